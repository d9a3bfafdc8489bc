-- The rows under audit. A table is a schema_name, a table_name and, where there are several versions, an exported_at.
SELECT * FROM typed_lines
