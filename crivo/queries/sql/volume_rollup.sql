SELECT coalesce(schema_name, 'TOTAL') AS schema_name, count(*) AS table_count, sum(lines)::BIGINT AS column_count,
    sum(table_rows)::BIGINT AS row_count
FROM (SELECT schema_name, count(*) AS lines, max(num_rows) AS table_rows FROM catalog GROUP BY schema_name, table_name) t
GROUP BY ROLLUP (t.schema_name)
