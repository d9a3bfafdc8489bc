WITH keyless AS (SELECT line_no, schema_name, owner, table_name FROM design_issues WHERE rule = 'MQRL011'),
own_rows AS (
    SELECT line_no, min(row_seq) AS row_seq, count(*) OVER (PARTITION BY line_no) AS checked_rows
    FROM keyless JOIN fetched_rows ON scope = owner AND table_key = upper(table_name) GROUP BY line_no, cells
),
known AS (
    SELECT DISTINCT k.line_no, upper(column_name) AS column_key
    FROM keyless k JOIN catalog USING (schema_name, table_name) WHERE column_name != ''
),
first_values AS (
    SELECT line_no, checked_rows, row_seq, column_key, first(value ORDER BY place) AS value
    FROM own_rows JOIN fetched_cells USING (row_seq) JOIN known USING (line_no, column_key)
    WHERE checked_rows > 1 GROUP BY ALL
),
singles AS (
    SELECT line_no, checked_rows, column_key FROM first_values GROUP BY ALL HAVING count(DISTINCT value) = checked_rows
),
others AS (SELECT * FROM first_values ANTI JOIN singles USING (line_no, column_key) WHERE value IS NOT NULL),
found AS (
    SELECT line_no, checked_rows, column_key AS first_column, '' AS second_column FROM singles
    UNION ALL
    SELECT line_no, checked_rows, a.column_key, b.column_key
    FROM others a JOIN others b USING (line_no, checked_rows, row_seq) WHERE a.column_key < b.column_key
    GROUP BY ALL HAVING count(DISTINCT (a.value, b.value)) = checked_rows
)
SELECT * EXCLUDE (owner) FROM keyless JOIN found USING (line_no)
