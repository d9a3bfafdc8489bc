SELECT schema_name, line_no, sum(n)::BIGINT AS evaluated_rows, count(*) AS valid_rows, sum(n - 1)::BIGINT AS invalid_rows,
    (list(value ORDER BY n DESC, value) FILTER (n > 1))[1:5] AS examples
FROM (
    SELECT schema_name, line_no, value, count(*) AS n FROM candidate_values
    WHERE metric = 'Redundancy detection' AND value IS NOT NULL GROUP BY ALL
)
GROUP BY schema_name, line_no
