SELECT line_no, schema_name, table_name, column_name, rule, description, data_type
FROM catalog, LATERAL (
    VALUES ('SITE001', 'Length missing',
            upper(data_type) IN ('CHAR', 'NCHAR', 'VARCHAR2', 'NVARCHAR2', 'RAW') AND data_length <= 0),
        ('SITE002', 'More nulls than rows', num_nulls > num_rows),
        ('SITE003', 'More distinct values than rows', num_distinct > num_rows),
        ('SITE004', 'Nulls in a required column', NOT nullable AND num_nulls > 0),
        ('SITE005', 'Disabled constraint', upper(constraints) LIKE '%DISABLED%')
) site(rule, description, holds)
WHERE holds
