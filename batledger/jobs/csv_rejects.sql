-- The lines that the two loads reject.
SELECT 'batting' AS source, line_id, file_name, line_no, raw_line, reason
FROM ({{ checked_batting_lines }}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'people', line_id, file_name, line_no, raw_line, reason
FROM ({{ checked_people_lines }}) WHERE reason IS NOT NULL
