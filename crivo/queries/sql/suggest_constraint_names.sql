SELECT line_no, schema_name, table_name, column_name, rule, constraint_name,
    CASE WHEN table_name = '' THEN '' WHEN rule = 'MQME009' THEN 'PK_' || subject WHEN rule = 'MQME010' THEN 'FK_' || subject
        ELSE subject || '_UK' END AS suggested_value,
    if(table_name = '', 0, 0.8)::DOUBLE AS confidence
FROM (SELECT *, upper(table_name || if(column_name = '', '', '_' || column_name)) AS subject FROM constraint_name_issues)
