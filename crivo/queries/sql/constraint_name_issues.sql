SELECT line_no, schema_name, table_name, column_name, rule, constraint_name, data_type
FROM design_issues WHERE rule IN ('MQME009', 'MQME010', 'MQME011')
