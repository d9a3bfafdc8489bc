SELECT line_no, schema_name, table_name, column_name, metric, coalesce(fetched, 0) AS fetched_rows,
    coalesce(evaluated, 0) AS evaluated_rows,
    CASE WHEN fetched IS NULL THEN 'MISSING_SAMPLE' WHEN evaluated IS NULL THEN 'MISSING_COLUMN'
        WHEN evaluated = 0 THEN 'NO_VALUES' ELSE 'AVAILABLE' END AS availability
FROM scanned_candidates
LEFT JOIN (SELECT scope, table_key, count(*) AS fetched FROM fetched_rows GROUP BY ALL) USING (scope, table_key)
LEFT JOIN (SELECT scope, table_key, column_key, count(value) AS evaluated FROM fetched_cells GROUP BY ALL)
    USING (scope, table_key, column_key)
