SELECT schema_name, rule, count(*) AS issues, count(DISTINCT table_name) AS affected_tables
FROM design_issues GROUP BY ALL
