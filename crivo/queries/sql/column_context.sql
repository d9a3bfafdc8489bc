SELECT line_no, c.schema_name, c.table_name, c.column_name, c.owner, table_comment,
    type_name || CASE WHEN type_name = 'NUMBER' THEN '(' || data_length || ',' || data_scale || ')'
        WHEN type_name IN ('CHAR', 'NCHAR', 'VARCHAR2', 'NVARCHAR2') THEN '(' || data_length || ')' ELSE '' END AS data_type,
    if(nullable, 'Y', 'N') AS nullable, is_pk, c.is_fk, is_unique, referenced_table, referenced_column,
    list_filter(names, lambda name, i: abs(i - list_position(names, c.column_name)) IN (1, 2)) AS neighbors,
    num_distinct, CASE WHEN num_rows > 0 THEN printf('%.6f', num_nulls / num_rows)::DOUBLE END AS null_ratio
FROM column_facts c
JOIN table_context USING (schema_name, table_name)
JOIN (SELECT schema_name, table_name, list(column_name ORDER BY line_no) AS names FROM catalog GROUP BY ALL)
    USING (schema_name, table_name)
LEFT JOIN inferred_references USING (line_no)
