SELECT * EXCLUDE (exported_at) FROM typed_lines
