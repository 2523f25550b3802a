-- The patched seasons with their final counts and rates.
SELECT playerid, yearid, cells_patched, last_written_at, ab, hits, {{ row_rates }}
FROM ({{ upsert_columns }})
JOIN (
    SELECT playerid, yearid, count(DISTINCT stat)::INT AS cells_patched,
        max(written_at) AS last_written_at
    FROM ({{ valid_patches }})
    GROUP BY playerid, yearid
) USING (playerid, yearid)
