SELECT * EXCLUDE (exported_at) FROM constraint_entries
