SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY occurrences DESC, value)::INT AS pos,
    value, occurrences, sum(occurrences - 1) OVER (PARTITION BY table_name, column_name)::BIGINT AS surplus_rows
FROM (SELECT table_name, column_name, value, count(value) AS occurrences FROM descriptive_cells GROUP BY ALL)
WHERE occurrences > 1
QUALIFY pos <= 5
