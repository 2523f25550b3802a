-- The unquoted fields of raw_line, with null for empty ones; null as a whole if quoting is broken.
CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
    regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),'),
    lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END, ''))
END
