SELECT line_no, schema_name, table_name, column_name, rule, token, observed, expected, data_type
FROM design_issues WHERE token IS NOT NULL
