SELECT line_no, schema_name, table_name, column_name, rule, data_type
FROM design_issues WHERE rule IN ('MQME008', 'MQME027')
