-- Every biography line that should hold a record, with its fields and the reason to reject it.
SELECT *, CASE
    WHEN f IS NULL OR len(f) <> 24 THEN 'shape'
    WHEN len(list_filter(f[2:4] || f[8:10], lambda v: v IS NOT NULL AND NOT (
        regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS INT) IS NOT NULL))) > 0 THEN 'value'
    WHEN NOT regexp_full_match(f[17], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'value'
    WHEN len(list_filter(f[21:22], lambda v: v IS NOT NULL AND NOT (
        regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND v >= '0001'
        AND try_cast(v AS DATE) IS NOT NULL))) > 0 THEN 'value'
    WHEN f[1] IS NULL THEN 'key'
END AS reason
FROM (SELECT *, {{ csv_fields }} AS f FROM people_csv_lines WHERE line_no <> 1 AND raw_line <> '')
