-- Seasons whose printed average is not the exact fraction rounded half away from zero.
SELECT *, CASE
    WHEN plain_avg IS NULL AND rounded_avg = 0 THEN 'null_vs_zero'
    WHEN rounded_avg <> round(1000::BIGINT * hits / nullif(ab, 0)) / 1000 THEN 'rounding'
END AS kind
FROM (
    SELECT playerid, yearid, hits, ab, hits / nullif(ab, 0) AS plain_avg,
        {{ printed_average }} AS rounded_avg
    FROM player_batting_by_year
)
WHERE kind IS NOT NULL
