-- Every batting line that should hold a record, with its fields and the reason to reject it.
SELECT *, CASE
    WHEN f IS NULL OR len(f) <> 22 THEN 'shape'
    WHEN len(list_filter(f[2:3] || f[6:22], lambda v: v IS NOT NULL AND NOT (
        regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS INT) IS NOT NULL))) > 0 THEN 'value'
    WHEN f[1] IS NULL OR f[2] IS NULL THEN 'key'
END AS reason
FROM (SELECT *, {{ csv_fields }} AS f FROM batting_csv_lines WHERE line_no <> 1 AND raw_line <> '')
