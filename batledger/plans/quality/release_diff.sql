-- The cells that differ between the stints delivered by mid-2018 and all of them.
WITH old AS (
    SELECT * FROM batting_stints
    WHERE delivered_at < TIMESTAMPTZ '2018-07-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY playerid, yearid, stint ORDER BY revised_at DESC, record_id DESC) = 1
), new AS ({{ current_stints }}), cells AS (
    SELECT release, playerid, yearid, stint,
        unnest(string_split('teamid, lgid, {{ count_columns }}', ', ')) AS column_name,
        unnest([teamid, lgid] || [{{ count_columns }}]::VARCHAR[]) AS value
    FROM (SELECT 'old' AS release, * FROM old UNION ALL SELECT 'new', * FROM new)
)
SELECT playerid, yearid, stint, column_name, o.value AS old_value, n.value AS new_value
FROM cells o JOIN cells n USING (playerid, yearid, stint, column_name)
WHERE o.release = 'old' AND n.release = 'new' AND o.value IS DISTINCT FROM n.value
UNION ALL
SELECT playerid, yearid, stint, '*', NULL, NULL FROM new ANTI JOIN old USING (playerid, yearid, stint)
