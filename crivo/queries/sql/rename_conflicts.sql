WITH suggested(schema_name, kind, scope_table, old_name, new_name) AS (
    SELECT schema_name, 'table', '', upper(table_name), suggested_value FROM suggest_singular_names
    UNION SELECT schema_name, 'table', '', upper(table_name), suggested_value FROM suggest_shorter_names WHERE rule = 'MQME013'
    UNION SELECT schema_name, 'column', upper(table_name), upper(column_name), suggested_value
    FROM suggest_shorter_names WHERE rule = 'MQME015'
    UNION SELECT schema_name, 'column', upper(table_name), upper(column_name), suggested_value FROM suggest_column_prefixes
    UNION SELECT schema_name, 'constraint', '', upper(constraint_name), suggested_value FROM suggest_constraint_names
),
existing(schema_name, kind, scope_table, new_name, taken) AS (
    SELECT schema_name, 'table', '', upper(table_name), true FROM catalog
    UNION SELECT schema_name, 'column', upper(table_name), upper(column_name), true FROM catalog
    UNION SELECT schema_name, 'constraint', '', upper(constraint_name), true FROM constraint_list
)
SELECT schema_name, kind, scope_table, old_name, new_name, coalesce(taken, false) AS name_taken,
    count(*) OVER (PARTITION BY schema_name, kind, scope_table, new_name) > 1 AS shared_target,
    count(*) OVER (PARTITION BY schema_name, kind, scope_table, old_name) > 1 AS rival_target,
    length(new_name) > 30 AS too_long
FROM suggested LEFT JOIN existing USING (schema_name, kind, scope_table, new_name)
WHERE new_name NOT IN ('', old_name)
QUALIFY name_taken OR shared_target OR rival_target OR too_long
