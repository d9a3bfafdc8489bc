SELECT line_no, schema_name, table_name, rule FROM design_issues WHERE rule IN ('MQRL011', 'MQRL012')
