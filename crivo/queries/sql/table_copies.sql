WITH names AS (
    SELECT DISTINCT schema_name, table_name, upper(column_name) AS name FROM catalog_refresh_merge WHERE column_name != ''
),
audited AS (SELECT * FROM catalog_refresh_merge INTERSECT SELECT * FROM kept_catalog),
sizes AS (
    SELECT schema_name, table_name, count(*) AS size,
        (schema_name, table_name) NOT IN (SELECT schema_name, table_name FROM audited) AS excluded
    FROM names GROUP BY schema_name, table_name
),
pairs AS (
    SELECT schema_name, a.table_name, b.table_name AS other_table, count(*) AS shared_columns
    FROM names a JOIN names b USING (schema_name, name) WHERE a.table_name < b.table_name GROUP BY ALL
)
SELECT p.*, a.size + b.size - shared_columns AS all_columns, shared_columns / all_columns AS similarity,
    a.excluded AS table_excluded, b.excluded AS other_excluded
FROM pairs p
JOIN sizes a ON a.schema_name = p.schema_name AND a.table_name = p.table_name
JOIN sizes b ON b.schema_name = p.schema_name AND b.table_name = p.other_table
WHERE shared_columns >= 3 AND 10 * shared_columns >= 7 * all_columns
