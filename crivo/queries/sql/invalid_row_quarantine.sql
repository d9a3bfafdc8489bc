SELECT seq_nota, cod_contribuinte, list(column_name ORDER BY place) AS failed_columns
FROM invoice_verdicts WHERE NOT valid GROUP BY ALL
