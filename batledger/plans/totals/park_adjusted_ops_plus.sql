-- Each season's OPS+ against league and park, its stints weighted by plate trips.
WITH kept AS (
    SELECT * FROM ({{ current_stints }})
    WHERE lgid IS NOT NULL AND ab > 0 AND hits >= 0 AND doubles >= 0 AND triples >= 0 AND hr >= 0
        AND bb >= 0 AND hbp >= 0 AND (yearid < 1954 OR sf >= 0)
), leagues AS (
    SELECT yearid, lgid, {{ pooled_rates }} FROM kept GROUP BY yearid, lgid
)
SELECT playerid, yearid, count(*) AS stints, sum(s.trips)::BIGINT AS trips,
    sum(100 * (s.obp / l.obp + s.slg / l.slg - 1) * 100 / CASE WHEN bpf > 0 THEN bpf ELSE 100 END
        * s.trips) / sum(s.trips) AS ops_plus
FROM (SELECT *, {{ plate_trips }} AS trips, {{ row_rates }} FROM kept) s
JOIN leagues l USING (yearid, lgid)
LEFT JOIN team_seasons USING (teamid, yearid)
WHERE l.obp <> 0 AND l.slg <> 0
GROUP BY playerid, yearid
