WITH sizes AS (
    SELECT schema_name, table_name, max(num_rows) AS table_rows, count(DISTINCT column_name) AS column_count,
        table_rows * column_count AS cells,
        coalesce(sum(num_nulls) FILTER (nullable AND NOT default_on_null), 0)::BIGINT AS null_cells
    FROM catalog GROUP BY schema_name, table_name, exported_at
)
SELECT *,
    CASE WHEN schema_name IN (SELECT schema_name FROM catalog WHERE nullable AND NOT default_on_null)
        THEN if(cells = 0, 0, null_cells / cells * 100) END AS null_percent
FROM sizes
