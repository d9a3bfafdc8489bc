WITH declared AS (
    SELECT * REPLACE (upper(table_name) AS table_name, upper(column_name) AS column_name) FROM catalog c
    WHERE schema_name = 'tributario' AND upper(c.table_name) IN ('CONTRIBUINTE', 'NOTA_FISCAL', 'MUNICIPIO')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY upper(c.table_name), upper(c.column_name))
)
SELECT table_name, column_name,
    CASE WHEN m.num_rows IS NULL THEN 'NOT_STORED' WHEN d.num_rows IS NULL THEN 'UNDESCRIBED' ELSE 'BOTH' END AS presence,
    d.num_rows AS declared_rows, m.num_rows AS measured_rows, d.num_nulls AS declared_nulls, m.num_nulls AS measured_nulls,
    d.num_distinct AS declared_distinct, m.num_distinct AS measured_distinct,
    CASE WHEN m.data_type = 'VARCHAR2' AND upper(d.data_type) IN ('CHAR', 'NCHAR', 'VARCHAR2', 'NVARCHAR2') THEN (
        SELECT count(*) FROM stored_cells s
        WHERE upper(s.table_name) = d.table_name AND upper(s.column_name) = d.column_name AND length(stored) > d.data_length
    ) END AS overlong_rows
FROM declared d FULL JOIN profile_tables m USING (table_name, column_name)
