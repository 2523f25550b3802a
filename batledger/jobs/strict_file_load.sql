-- The load log when a single bad line refuses its whole file.
WITH files AS (
    SELECT file_name, count(line_id) AS records, count(reason) AS bad_records,
        min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
        CASE WHEN count(reason) = 0 THEN 'loaded' ELSE 'refused' END AS status
    FROM (SELECT DISTINCT file_name FROM batting_csv_lines)
    LEFT JOIN ({{ checked_batting_lines }}) USING (file_name)
    GROUP BY file_name
), winners AS (
    SELECT file_name
    FROM ({{ accepted_batting_lines }}) JOIN files USING (file_name)
    WHERE status = 'loaded'
    QUALIFY row_number() OVER (
        PARTITION BY playerid, yearid
        ORDER BY delivered_at DESC, stint DESC NULLS LAST, line_id DESC) = 1
)
SELECT *, (SELECT count(*) FROM winners w WHERE w.file_name = files.file_name) AS seasons_written
FROM files
