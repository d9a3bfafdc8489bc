-- Reads raw_lines from raw_lines_with_updates.
SELECT schema_name, table_name, column_name, rule, expected,
    if(count(i.exported_at) = 0, 'FIXED', 'NEW') AS change_type, newest AS exported_at
FROM design_issues i
JOIN (SELECT schema_name, table_name, max(exported_at) AS newest FROM catalog GROUP BY ALL) USING (schema_name, table_name)
WHERE newest IS NOT NULL AND coalesce(i.exported_at = newest, true)
GROUP BY schema_name, table_name, column_name, rule, expected, newest
HAVING count(i.exported_at) IN (0, count(*))
