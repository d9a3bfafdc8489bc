SELECT table_name, column_name, semantic_tag, count(valid) AS evaluated_rows, count(*) FILTER (valid) AS valid_rows,
    evaluated_rows - valid_rows AS invalid_rows, if(evaluated_rows = 0, 0, (1 - invalid_rows / evaluated_rows) * 100) AS score
FROM stored_verdicts GROUP BY table_name, column_name, semantic_tag
