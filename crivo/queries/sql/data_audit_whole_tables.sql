-- Reads fetched_rows from stored_rows.
-- Reads scanned_candidates from candidates_by_schema.
SELECT * FROM data_audit_report
WHERE schema_name = 'tributario' AND upper(table_name) IN ('CONTRIBUINTE', 'NOTA_FISCAL', 'MUNICIPIO')
