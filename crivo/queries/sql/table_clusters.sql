WITH RECURSIVE both_ways AS (SELECT * FROM table_links UNION SELECT schema_name, target, source FROM table_links),
reached(schema_name, source, label) AS (
    SELECT schema_name, upper(table_name), upper(table_name) FROM catalog
    UNION SELECT schema_name, target, label FROM reached JOIN both_ways USING (schema_name, source) WHERE label < target
)
SELECT schema_name, source AS table_name, min(label) AS cluster_name,
    count(*) OVER (PARTITION BY schema_name, min(label)) AS cluster_size
FROM reached GROUP BY schema_name, source
