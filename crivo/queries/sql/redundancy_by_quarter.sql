WITH received AS (
    SELECT coalesce(year(dat_recepcao) || '-Q' || quarter(dat_recepcao), '') AS batch,
        unnest(['nom_destinatario', 'dsc_email_destinatario', 'dsc_produto', 'txt_complemento']) AS column_name,
        trim(unnest([nom_destinatario, dsc_email_destinatario, dsc_produto, txt_complemento]), :white_space) AS stripped
    FROM nota_fiscal
), valued AS (
    SELECT batch, column_name, if(lower(stripped) IN ('', 'nan', 'null', 'none'), NULL, stripped) AS value FROM received
)
SELECT own.batch AS quarter, column_name, count(value) FILTER (valued.batch = own.batch) AS added_rows,
    count(value) AS evaluated_rows, count(DISTINCT value) AS valid_rows, evaluated_rows - valid_rows AS invalid_rows,
    (1 - invalid_rows / nullif(evaluated_rows, 0)) * 100 AS score
FROM (SELECT DISTINCT batch FROM received) own JOIN valued ON valued.batch <= own.batch
GROUP BY own.batch, column_name
