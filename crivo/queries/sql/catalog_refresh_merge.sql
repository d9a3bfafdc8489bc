-- Reads raw_lines from raw_lines_with_updates.
SELECT * FROM typed_lines
QUALIFY exported_at IS NOT DISTINCT FROM max(exported_at) OVER (PARTITION BY schema_name, table_name)
