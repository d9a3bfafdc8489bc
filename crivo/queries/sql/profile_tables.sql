WITH described AS (
    SELECT 'contribuinte' AS table_name, row_number() OVER () AS column_id, * FROM (DESCRIBE contribuinte)
    UNION ALL SELECT 'nota_fiscal', row_number() OVER (), * FROM (DESCRIBE nota_fiscal)
    UNION ALL SELECT 'municipio', row_number() OVER (), * FROM (DESCRIBE municipio)
)
SELECT upper(table_name) AS table_name, column_id::INT AS column_id, upper(column_name) AS column_name,
    CASE WHEN column_type = 'VARCHAR' THEN 'VARCHAR2' WHEN column_type IN ('DATE', 'TIMESTAMP') THEN column_type
        ELSE 'NUMBER' END AS data_type,
    CASE column_type WHEN 'VARCHAR' THEN coalesce(max(length(stored)), 0) WHEN 'BIGINT' THEN 19
        WHEN 'DECIMAL(15,2)' THEN 15 ELSE 0 END AS data_length,
    if(column_type = 'DECIMAL(15,2)', 2, 0)::BIGINT AS data_scale,
    count(row_key) AS num_rows, num_rows - count(stored) AS num_nulls, count(DISTINCT stored) AS num_distinct,
    CASE WHEN column_type = 'VARCHAR' THEN avg(length(stored)) END AS avg_col_len
FROM described d LEFT JOIN stored_cells USING (table_name, column_name)
GROUP BY d.table_name, d.column_id, d.column_name, column_type
