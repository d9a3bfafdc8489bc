SELECT line_no, schema_name, owner, table_name, column_name FROM kept_catalog
