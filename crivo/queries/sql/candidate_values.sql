SELECT * FROM scanned_candidates JOIN fetched_cells USING (scope, table_key, column_key)
