SELECT *, upper(schema_name) AS scope, upper(table_name) AS table_key, upper(column_name) AS column_key
FROM rule_candidates WHERE calculation_method = 'DATA_SCAN_REQUIRED'
