-- The seasons that set a league record.
WITH records AS (
    SELECT lgid, stat, yearid, playerid, record_value,
        max(record_value) OVER (PARTITION BY lgid, stat ORDER BY yearid
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
    FROM player_batting_by_year UNPIVOT (record_value FOR stat IN (hits, hr, rbi, sb))
    WHERE lgid IS NOT NULL AND record_value > 0
    QUALIFY record_value > coalesce(previous_record, 0)
        AND record_value = max(record_value) OVER (PARTITION BY lgid, stat, yearid)
)
SELECT *, (
    SELECT min(later.yearid) FROM records later
    WHERE later.lgid = records.lgid AND later.stat = records.stat AND later.yearid > records.yearid
) AS broken_in
FROM records
