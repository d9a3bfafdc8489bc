SELECT *, row_number() OVER (PARTITION BY schema_name, key_name ORDER BY first_line) AS pos,
    count(*) OVER (PARTITION BY schema_name, key_name) AS table_count
FROM (
    SELECT schema_name, upper(column_name) AS key_name, upper(table_name) AS key_table, min(line_no) AS first_line
    FROM catalog WHERE (is_pk OR is_unique) AND table_name != '' AND column_name != '' GROUP BY ALL
)
