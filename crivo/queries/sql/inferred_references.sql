SELECT line_no, c.schema_name, table_name, column_name, is_fk, key_table AS referenced_table, key_name AS referenced_column,
    len(list_intersect(tokens, regexp_extract_all(key_table, '[A-Z0-9]+')))::INT AS shared_tokens
FROM column_facts c
JOIN key_index k ON k.schema_name = c.schema_name AND key_name = upper(column_name) AND key_table != upper(table_name)
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY shared_tokens DESC, pos) = 1
