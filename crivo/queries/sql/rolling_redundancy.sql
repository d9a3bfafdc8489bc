WITH received AS (
    SELECT date_trunc('month', dat_recepcao)::DATE AS first_day,
        unnest(['nom_destinatario', 'dsc_email_destinatario', 'dsc_produto', 'txt_complemento']) AS column_name,
        trim(unnest([nom_destinatario, dsc_email_destinatario, dsc_produto, txt_complemento]), :white_space) AS stripped
    FROM nota_fiscal
), valued AS (
    SELECT first_day, column_name, if(lower(stripped) IN ('', 'nan', 'null', 'none'), NULL, stripped) AS value
    FROM received
)
SELECT strftime(own.first_day, '%Y-%m') AS month, column_name, count(value) AS evaluated_rows,
    count(DISTINCT value) AS valid_rows, evaluated_rows - valid_rows AS invalid_rows,
    (1 - invalid_rows / nullif(evaluated_rows, 0)) * 100 AS score
FROM (SELECT DISTINCT first_day FROM received) own
JOIN valued ON valued.first_day BETWEEN own.first_day - INTERVAL 2 MONTH AND own.first_day
GROUP BY own.first_day, column_name
