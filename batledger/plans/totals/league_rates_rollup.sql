-- League seasons with their subtotals.
SELECT CASE WHEN grouping(yearid) = 0 AND grouping(lgid) = 0 THEN 'league_season'
        WHEN grouping(yearid) = 0 THEN 'season' WHEN grouping(lgid) = 0 THEN 'league'
        ELSE 'all' END AS level,
    yearid, lgid, count(DISTINCT playerid) AS players,
    {{ headline_sums }},
    {{ pooled_rates }}
FROM ({{ current_stints }})
GROUP BY CUBE (yearid, lgid)
HAVING count(*) > 0
