SELECT month_start, column_name, count(*) AS evaluated_rows, count(DISTINCT value) AS distinct_values,
    evaluated_rows - distinct_values AS surplus_rows, distinct_values / evaluated_rows * 100 AS score
FROM (
    SELECT DISTINCT seq_nota, date_trunc('month', dat_recepcao)::DATE AS month_start, column_name, value
    FROM descriptive_cells JOIN nota_fiscal ON row_key = seq_nota
    WHERE table_name = 'nota_fiscal' AND value IS NOT NULL
)
GROUP BY month_start, column_name
