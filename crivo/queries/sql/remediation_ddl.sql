SELECT line_no, schema_name, rule,
    CASE WHEN rule IN ('MQME014', 'MQME015')
            THEN format('ALTER TABLE {} RENAME COLUMN {} TO {};', target, upper(column_name), suggested_value)
        WHEN rule IN ('MQME012', 'MQME013') THEN format('ALTER TABLE {} RENAME TO {};', target, suggested_value)
        WHEN rule IN ('MQME009', 'MQME010', 'MQME011')
            THEN format('ALTER TABLE {} RENAME CONSTRAINT {} TO {};', target, upper(constraint_name), suggested_value)
        WHEN rule = 'MQME008' THEN format('COMMENT ON COLUMN {}.{} IS ''{}'';', target, upper(column_name), quoted)
        WHEN rule = 'MQME027' THEN format('COMMENT ON TABLE {} IS ''{}'';', target, quoted)
    END AS ddl
FROM (
    SELECT *, if(owner = '', '', owner || '.') || upper(table_name) AS target, replace(suggested_value, '''', '''''') AS quoted
    FROM issues_with_suggestions WHERE suggested_value != ''
)
WHERE ddl IS NOT NULL
