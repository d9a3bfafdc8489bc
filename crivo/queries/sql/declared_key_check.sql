WITH parts AS (
    SELECT DISTINCT upper(table_name) AS table_name, upper(constraint_name) AS constraint_name, upper(column_name) AS part
    FROM constraint_list WHERE schema_name = 'tributario' AND constraint_type IN ('PRIMARY KEY', 'UNIQUE')
),
keys AS (
    SELECT k.table_name, constraint_name, list(part ORDER BY part) AS key_columns
    FROM parts k LEFT JOIN profile_tables p ON p.table_name = k.table_name AND p.column_name = part
    GROUP BY ALL HAVING count(p.column_name) = count(*)
),
rows_as_json AS (
    SELECT 'CONTRIBUINTE' AS table_name, to_json(t) AS fields FROM contribuinte t
    UNION ALL SELECT 'NOTA_FISCAL', to_json(t) FROM nota_fiscal t
    UNION ALL SELECT 'MUNICIPIO', to_json(t) FROM municipio t
),
groups AS (
    SELECT table_name, constraint_name, list_count(key_values) = len(key_values) AS complete, count(*) AS n
    FROM (SELECT *, list_transform(key_columns, lambda part: json_extract_string(fields, lower(part))) AS key_values
          FROM keys JOIN rows_as_json USING (table_name))
    GROUP BY table_name, constraint_name, key_values
)
SELECT table_name, constraint_name, key_columns, coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (complete), 0)::BIGINT AS checked_rows, count(*) FILTER (complete) AS distinct_keys,
    count(*) FILTER (complete AND n > 1) AS repeated_keys, coalesce(max(n) FILTER (complete), 0) AS largest_group
FROM keys LEFT JOIN groups USING (table_name, constraint_name)
GROUP BY ALL
