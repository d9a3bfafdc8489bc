SELECT issue_day, column_name, count(*) AS invoices, count(valid) AS evaluated_rows,
    count(*) FILTER (NOT valid) AS invalid_rows, if(evaluated_rows = 0, 0, (1 - invalid_rows / evaluated_rows) * 100) AS score
FROM invoice_verdicts GROUP BY issue_day, column_name
