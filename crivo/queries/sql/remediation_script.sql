WITH written AS (
    SELECT *,
        CASE WHEN rule IN ('MQME012', 'MQME013', 'MQME027') THEN 'table'
            WHEN rule IN ('MQME008', 'MQME014', 'MQME015') THEN 'column' ELSE 'constraint' END AS kind,
        if(kind = 'column', table_name, '') AS scope_table,
        CASE kind WHEN 'table' THEN table_name WHEN 'column' THEN column_name ELSE constraint_name END AS old_name,
        if(rule IN ('MQME008', 'MQME027'), NULL, suggested_value) AS new_name
    FROM issues_with_suggestions JOIN remediation_ddl USING (schema_name, line_no, rule)
)
SELECT schema_name, if(new_name IS NULL, 1, 1 + list_position(['constraint', 'column', 'table'], kind)) AS step,
    line_no, table_name, rule, ddl
FROM written LEFT JOIN rename_conflicts USING (schema_name, kind, scope_table, old_name, new_name)
WHERE NOT coalesce(name_taken OR shared_target OR too_long, false)
    AND old_name IS DISTINCT FROM new_name
    AND list_bool_and([regexp_full_match(n, '[A-Z][A-Z0-9_$#]*') FOR n IN [owner, table_name, old_name, new_name]])
QUALIFY row_number() OVER (
    PARTITION BY schema_name, kind, scope_table, old_name, step ORDER BY confidence DESC, line_no, rule
) = 1
