WITH counted AS (
    SELECT *, count(*) FILTER (NOT valid) OVER (PARTITION BY cod_contribuinte, column_name) AS failures FROM invoice_verdicts
)
SELECT v.cod_contribuinte, nom_contribuinte AS issuer_name, count(DISTINCT seq_nota) AS invoices,
    count(DISTINCT seq_nota) FILTER (NOT valid) AS failed_invoices, count(valid) AS evaluated_values,
    count(*) FILTER (NOT valid) AS invalid_values,
    if(evaluated_values = 0, 0, (1 - invalid_values / evaluated_values) * 100) AS score,
    first(column_name ORDER BY failures DESC, place) FILTER (NOT valid) AS worst_column
FROM counted v LEFT JOIN contribuinte c ON v.cod_contribuinte = c.cod_contribuinte
GROUP BY v.cod_contribuinte, nom_contribuinte
