SELECT schema_name, row_number() OVER (PARTITION BY schema_name ORDER BY issues DESC, row_count DESC, table_name)::INT AS pos,
    table_name, issues, rules, row_count, table_role,
    (SELECT count(*) FROM related_tables r
     WHERE r.schema_name = t.schema_name AND list_contains(r.related_tables, upper(t.table_name))) AS referring_tables
FROM (SELECT schema_name, table_name, count(*) AS issues, list_sort(list(DISTINCT rule)) AS rules
      FROM design_issues GROUP BY ALL) t
JOIN table_roles USING (schema_name, table_name)
QUALIFY pos <= 10
