-- Each player's career line.
SELECT playerid, namelast, min(yearid) AS first_year, max(yearid) AS last_year,
    count(DISTINCT yearid) AS seasons,
    {{ summed_counts }},
    {{ pooled_rates }}
FROM ({{ current_stints }}) LEFT JOIN player_info USING (playerid)
GROUP BY playerid, namelast
