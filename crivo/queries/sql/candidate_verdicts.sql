-- Reads tagged_values from candidate_values.
SELECT line_no, schema_name, table_name, column_name, semantic_tag, count(*) AS evaluated_rows,
    count(*) FILTER (valid) AS valid_rows, count(*) FILTER (NOT valid) AS invalid_rows,
    (1 - invalid_rows / evaluated_rows) * 100 AS score, max(fetched_at) FILTER (NOT valid) AS last_invalid_at,
    (list(value ORDER BY row_seq, place, value) FILTER (NOT valid))[1:5] AS examples
FROM verdicts WHERE metric = 'Format Conformity' AND value IS NOT NULL
GROUP BY line_no, schema_name, table_name, column_name, semantic_tag
