WITH counts AS (
    SELECT line_no, schema_name, table_name, column_name, unnest(['Redundancy detection', 'Uniqueness']) AS metric,
        greatest(num_rows - num_nulls, 0) AS evaluated_rows, least(num_distinct, evaluated_rows) AS valid_rows,
        evaluated_rows - valid_rows AS invalid_rows
    FROM rule_candidates WHERE calculation_method = 'METADATA_STATISTICS'
)
SELECT *,
    CASE WHEN evaluated_rows = 0 THEN 0 WHEN metric = 'Uniqueness' THEN valid_rows / evaluated_rows * 100
        ELSE (1 - invalid_rows / evaluated_rows) * 100 END AS score,
    'CALCULATED_METADATA' AS status
FROM counts
