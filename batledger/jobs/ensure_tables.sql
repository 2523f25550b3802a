-- Type and fill of every column of the two tables.
WITH columns AS (
    SELECT 'player_batting_by_year' AS table_name, column_name, column_type, table_rows, filled
    FROM (DESCRIBE {{ scan_table }})
    JOIN (
        UNPIVOT (SELECT count(*) AS table_rows, count(COLUMNS(*)) FROM ({{ scan_table }}))
        ON COLUMNS(* EXCLUDE table_rows) INTO NAME column_name VALUE filled
    ) USING (column_name)
    UNION ALL
    SELECT 'player_info', column_name, column_type, table_rows, filled
    FROM (DESCRIBE player_info)
    JOIN (
        UNPIVOT (SELECT count(*) AS table_rows, count(COLUMNS(*)) FROM player_info)
        ON COLUMNS(* EXCLUDE table_rows) INTO NAME column_name VALUE filled
    ) USING (column_name)
)
SELECT table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type) END AS data_type,
    table_rows, filled AS non_null_rows
FROM columns
