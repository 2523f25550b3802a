-- Runs of consecutive .300 seasons.
WITH good AS (
    SELECT *, yearid - 1 IS DISTINCT FROM lag(yearid) OVER (PARTITION BY playerid ORDER BY yearid)
        AS opens
    FROM player_batting_by_year
    WHERE ab >= 300 AND 10::BIGINT * hits >= 3::BIGINT * ab
)
SELECT playerid, first_year, max(yearid) AS last_year, count(*)::INT AS seasons,
    sum(ab)::BIGINT AS ab, sum(hits)::BIGINT AS hits, sum(hits) / sum(ab) AS batting_avg
FROM (
    SELECT *, max(yearid) FILTER (opens) OVER (PARTITION BY playerid ORDER BY yearid) AS first_year
    FROM good
)
GROUP BY playerid, first_year
HAVING count(*) > 1
