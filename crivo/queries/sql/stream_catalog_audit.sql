-- Reads raw_lines from raw_update_lines.
WITH exports AS (SELECT schema_name, table_name, exported_at, count(*) AS catalog_rows FROM catalog GROUP BY ALL),
verdicts AS (
    SELECT schema_name, table_name, exported_at, count(*) AS issues, list_sort(list(DISTINCT rule)) AS rules
    FROM design_issues GROUP BY ALL
)
SELECT schema_name, table_name, exported_at, count(*) OVER t AS exports, catalog_rows,
    coalesce(issues, 0) AS issues, coalesce(rules, []) AS rules
FROM exports LEFT JOIN verdicts USING (schema_name, table_name, exported_at)
WINDOW t AS (PARTITION BY schema_name, table_name)
QUALIFY exported_at = max(exported_at) OVER t
