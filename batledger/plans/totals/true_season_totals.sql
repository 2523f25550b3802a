-- Each player's seasons with all stints summed.
SELECT playerid, yearid, count(*) AS stints, count(DISTINCT teamid) AS teams,
    {{ summed_counts }},
    {{ pooled_rates }}
FROM ({{ current_stints }})
GROUP BY playerid, yearid
