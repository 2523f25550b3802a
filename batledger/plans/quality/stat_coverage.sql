-- Nulls, zeros and range of each count per league and season.
SELECT yearid, lgid, stat, count(*) AS seasons,
    count(*) FILTER (value IS NULL) AS null_rows, count(*) FILTER (value = 0) AS zero_rows,
    min(value) AS min_value, max(value) AS max_value, count(value) / count(*) AS known_share
FROM player_batting_by_year UNPIVOT INCLUDE NULLS (value FOR stat IN ({{ count_columns }}))
GROUP BY yearid, lgid, stat
