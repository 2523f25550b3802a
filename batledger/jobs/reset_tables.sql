-- A reset keeps every column and no row.
SELECT table_name, column_name, data_type, 0::BIGINT AS table_rows, 0::BIGINT AS non_null_rows,
    filled.table_rows AS rows_before
FROM ({{ ensure_tables }}) filled
