-- Each player's five calendar years with the most total bases.
WITH stints AS (
    SELECT playerid, yearid, coalesce(COLUMNS(['ab', 'hits', 'doubles', 'triples', 'hr']), 0)
    FROM ({{ current_stints }})
)
SELECT playerid, start_year, count(DISTINCT yearid)::INT AS seasons,
    sum({{ total_bases }})::BIGINT AS total_bases, sum(ab)::BIGINT AS ab,
    total_bases / nullif(sum(ab), 0) AS slg
FROM (SELECT DISTINCT playerid, yearid AS start_year FROM stints) JOIN stints USING (playerid)
WHERE yearid BETWEEN start_year AND start_year + 4
GROUP BY playerid, start_year
QUALIFY row_number() OVER (PARTITION BY playerid ORDER BY total_bases DESC, start_year) = 1
