-- The effect of five single-column writes on seasons whose rates start out null.
WITH rated AS (
    SELECT yearid, ({{ printed_average }}) AS printed, {{ row_rates }}
    FROM player_batting_by_year
), writes (write_no, yearid, column_name, before, after) AS (
    SELECT 1, yearid, 'batting_avg', NULL::DOUBLE, printed FROM rated
    UNION ALL SELECT 2, yearid, 'batting_avg', printed, batting_avg FROM rated
    UNION ALL SELECT 3, yearid, 'slg', NULL, slg FROM rated
    UNION ALL SELECT 4, yearid, 'obp', NULL, obp FROM rated WHERE yearid >= 1954
    UNION ALL SELECT 5, yearid, 'obp', NULL, obp FROM rated WHERE yearid < 1954
)
SELECT write_no, yearid, column_name, count(*) AS cells,
    count(after) FILTER (before IS NULL) AS filled,
    count(before) FILTER (after IS NULL) AS cleared,
    count(*) FILTER (before <> after) AS changed,
    avg(after) AS mean_after
FROM writes
GROUP BY ALL
