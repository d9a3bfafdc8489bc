SELECT line_no, schema_name, table_name, rule, observed, expected, data_type
FROM design_issues WHERE rule IN ('MQME012', 'MQME013')
