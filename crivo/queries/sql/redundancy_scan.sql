WITH counts AS (
    SELECT table_name, column_name, count(value) AS evaluated_rows, count(DISTINCT value) AS valid_rows,
        evaluated_rows - valid_rows AS invalid_rows
    FROM descriptive_cells GROUP BY table_name, column_name
)
SELECT table_name, column_name, 'Redundancy detection' AS metric, evaluated_rows, valid_rows, invalid_rows,
    (1 - invalid_rows / nullif(evaluated_rows, 0)) * 100 AS score, if(evaluated_rows = 0, 'NOT_AVAILABLE', 'CALCULATED') AS status
FROM counts
UNION ALL
SELECT table_name, column_name, 'Uniqueness', evaluated_rows, valid_rows, invalid_rows,
    valid_rows / evaluated_rows * 100, 'CALCULATED_SAMPLE'
FROM counts WHERE evaluated_rows > 0
