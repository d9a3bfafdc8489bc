WITH RECURSIVE routes(schema_name, origin, source, steps) USING KEY (schema_name, origin, source) AS (
    SELECT schema_name, source, target, 1 FROM table_links
    UNION ALL
    SELECT DISTINCT r.schema_name, r.origin, l.target, r.steps + 1
    FROM routes r JOIN table_links l USING (schema_name, source)
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.routes k WHERE k.schema_name = r.schema_name AND k.origin = r.origin AND k.source = l.target
    )
),
outgoing AS (
    SELECT schema_name, origin AS table_name, count(*) FILTER (origin != source) AS depends_on,
        max(steps) FILTER (origin != source) AS depth, bool_or(origin = source) AS in_cycle
    FROM routes GROUP BY ALL
),
incoming AS (SELECT schema_name, source AS table_name, count(*) AS dependents FROM routes WHERE origin != source GROUP BY ALL)
SELECT schema_name, table_name, coalesce(depends_on, 0) AS depends_on, coalesce(dependents, 0) AS dependents,
    coalesce(depth, 0) AS depth, coalesce(in_cycle, false) AS in_cycle
FROM (SELECT DISTINCT schema_name, upper(table_name) AS table_name FROM catalog)
LEFT JOIN outgoing USING (schema_name, table_name)
LEFT JOIN incoming USING (schema_name, table_name)
