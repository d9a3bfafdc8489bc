-- For each key flag of a row, the names of the enabled constraints that stand for it.
SELECT c.line_no, c.exported_at, c.schema_name, c.owner, c.table_name, c.column_name, c.data_type, k.rule,
    coalesce(list(e.constraint_name ORDER BY e.pos) FILTER (e.constraint_type = k.kind),
             list(e.constraint_name ORDER BY e.pos)) AS names
FROM catalog c
JOIN (VALUES ('MQME009', 'PRIMARY KEY'), ('MQME010', 'FOREIGN KEY'), ('MQME011', 'UNIQUE')) k(rule, kind)
    ON contains(upper(c.constraints), k.kind)
JOIN constraint_entries e
    ON e.schema_name = c.schema_name AND e.line_no = c.line_no AND e.exported_at IS NOT DISTINCT FROM c.exported_at
WHERE e.enabled
GROUP BY ALL
