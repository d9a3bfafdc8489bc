-- The catalog after its renames. Each former table becomes a version of its own, so that tables stay apart.
SELECT c.* REPLACE (
    coalesce(nullif(singular.suggested_value, ''), nullif(short_table.suggested_value, ''), c.table_name) AS table_name,
    coalesce(nullif(prefixed.suggested_value, ''), nullif(short_column.suggested_value, ''), c.column_name) AS column_name,
    make_timestamp(dense_rank() OVER (ORDER BY c.table_name)) AS exported_at
)
FROM catalog c
LEFT JOIN suggest_column_prefixes prefixed ON prefixed.line_no = c.line_no
LEFT JOIN suggest_shorter_names short_column ON short_column.line_no = c.line_no AND short_column.rule = 'MQME015'
LEFT JOIN suggest_singular_names singular ON singular.schema_name = c.schema_name AND singular.table_name = c.table_name
LEFT JOIN suggest_shorter_names short_table
    ON short_table.schema_name = c.schema_name AND short_table.table_name = c.table_name AND short_table.rule = 'MQME013'
