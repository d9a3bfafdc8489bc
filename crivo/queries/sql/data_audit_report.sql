-- Reads catalog from kept_catalog.
WITH metrics AS (
    SELECT schema_name, line_no, metric, 0 AS evaluated_rows, 0 AS valid_rows, 0 AS invalid_rows, NULL::DOUBLE AS score,
        'NOT_AVAILABLE' AS status, availability AS issue, NULL::VARCHAR[] AS examples
    FROM candidate_availability WHERE availability != 'AVAILABLE'
    UNION ALL
    SELECT schema_name, line_no, metric, evaluated_rows, valid_rows, invalid_rows, score, status, '', NULL
    FROM redundancy_from_statistics
    UNION ALL
    SELECT schema_name, line_no, 'Format Conformity', evaluated_rows, valid_rows, invalid_rows, score, 'CALCULATED',
        if(invalid_rows > 0, 'INVALID_FORMAT', ''), examples
    FROM candidate_verdicts
    UNION ALL
    SELECT schema_name, line_no, 'Redundancy detection', evaluated_rows, valid_rows, invalid_rows,
        (1 - invalid_rows / evaluated_rows) * 100, 'CALCULATED', if(invalid_rows > 0, 'DUPLICATE_VALUES', ''), examples
    FROM candidate_repeats
    UNION ALL
    SELECT schema_name, line_no, 'Uniqueness', evaluated_rows, valid_rows, invalid_rows,
        valid_rows / evaluated_rows * 100, 'CALCULATED_SAMPLE', '', NULL
    FROM candidate_repeats
)
SELECT line_no, schema_name, table_name, column_name, metric, evaluated_rows, valid_rows, invalid_rows,
    coalesce(printf('%.2f', score), 'N/A') AS value, status, issue, coalesce(array_to_string(examples, ' | '), '') AS examples
FROM metrics JOIN catalog USING (schema_name, line_no)
