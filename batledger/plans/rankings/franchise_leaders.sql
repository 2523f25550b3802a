-- Each franchise's all-time top ten in four counts.
SELECT franchid, stat, playerid, franchname, sum(value)::BIGINT AS total,
    rank() OVER (PARTITION BY franchid, stat ORDER BY sum(value) DESC)::INT AS place
FROM (SELECT * FROM ({{ current_stints }}) UNPIVOT (value FOR stat IN (hits, hr, rbi, sb)))
JOIN team_seasons USING (teamid, yearid)
JOIN franchises USING (franchid)
GROUP BY franchid, stat, playerid, franchname
HAVING sum(value) > 0
QUALIFY place <= 10
