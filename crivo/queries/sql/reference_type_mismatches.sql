SELECT c.line_no, c.schema_name, c.table_name, c.column_name, c.data_type AS declared_type, c.referenced_table,
    target.data_type AS referenced_type
FROM column_context c
JOIN key_index k ON k.schema_name = c.schema_name AND key_name = c.referenced_column AND key_table = c.referenced_table
JOIN column_context target ON target.line_no = first_line
WHERE c.is_fk AND c.data_type != target.data_type
