WITH site AS (
    SELECT schema_name, rule FROM design_issues
    WHERE rule IN ('MQME008', 'MQME009', 'MQME010', 'MQME020', 'MQME021', 'MQME027', 'MQRL011', 'MQRL012')
    UNION ALL SELECT schema_name, 'MQME012' FROM first_lines WHERE upper(table_name) LIKE '%S'
    UNION ALL SELECT schema_name, 'MQME013' FROM first_lines WHERE length(table_name) > 24
    UNION ALL SELECT schema_name, 'MQME015' FROM catalog WHERE length(column_name) > 24
    UNION ALL SELECT schema_name, rule FROM design_issues
    WHERE rule = 'MQME014' AND left(upper(column_name), 4) NOT IN ('FLG_', 'IND_', 'SIG_')
    UNION ALL SELECT schema_name, rule FROM checked_constraint_names
    WHERE rule = 'MQME011' AND NOT list_bool_or(list_transform(names, lambda name: starts_with(upper(name), 'UK_')))
    UNION ALL SELECT schema_name, 'MQRL013' FROM column_facts
    WHERE list_has_any(tokens, ['ID', 'COD', 'CPF', 'CNPJ', 'PLACA', 'RENAVAM', 'CHASSI', 'MATRICULA', 'PROTOCOLO'])
        AND NOT (is_pk OR is_fk OR is_unique)
    UNION ALL SELECT schema_name, 'MQRL014' FROM type_tests
    WHERE fails
        AND NOT (expected = '<= 64 chars' AND type_name NOT IN ('CLOB', 'TEXT', 'LONG') AND data_length <= 100)
        AND NOT (token IS NOT DISTINCT FROM 'CPF' AND is_text AND data_length = 20)
)
SELECT schema_name, rule, coalesce(issues, 0) AS default_issues, coalesce(site_issues, 0) AS site_issues
FROM issue_counts FULL JOIN (SELECT schema_name, rule, count(*) AS site_issues FROM site GROUP BY ALL) USING (schema_name, rule)
