-- Every test of type against name that applies to a row, and whether the row fails it.
WITH facts AS (SELECT * REPLACE (is_text OR type_name = 'RAW' AS is_text) FROM column_facts),
prefixed AS (SELECT *, tokens[1] AS prefix FROM facts WHERE len(tokens) >= 2),
sizes(token, lengths, expected) AS (
    VALUES ('CPF', [11, 14], 'CHAR/VARCHAR2 length 11 or 14'), ('CNPJ', [14, 18], 'CHAR/VARCHAR2 length 14 or 18'),
        ('CEP', [8, 9], 'CHAR/VARCHAR2 length 8 or 9'), ('UF', [2], 'CHAR/VARCHAR2 length 2'),
        ('PLACA', [7, 8], 'CHAR/VARCHAR2 length 7 or 8'), ('EMAIL', NULL, 'text up to 254 chars')
)
SELECT *, NOT is_date AS fails, type_name AS observed, 'DATE/TIMESTAMP' AS expected FROM prefixed WHERE prefix = 'DAT'
UNION ALL BY NAME
SELECT *, NOT (data_length = 1 AND (is_text OR (is_numeric AND data_scale = 0))) AS fails,
    type_name || '(' || data_length || ')' AS observed, 'CHAR/VARCHAR2(1) or NUMBER(1,0)' AS expected
FROM prefixed WHERE prefix IN ('FLG', 'IND')
UNION ALL BY NAME
SELECT *, NOT is_numeric AS fails, type_name AS observed, 'numeric' AS expected FROM prefixed WHERE prefix = 'VLR'
UNION ALL BY NAME
SELECT *, NOT (is_numeric AND data_scale = 0) AS fails, data_scale::VARCHAR AS observed, 'numeric scale in [0]' AS expected
FROM prefixed WHERE prefix = 'QTD'
UNION ALL BY NAME
SELECT *, type_name IN ('CLOB', 'TEXT', 'LONG') OR (is_text AND data_length > 64) AS fails,
    data_length::VARCHAR AS observed, '<= 64 chars' AS expected
FROM prefixed WHERE prefix = 'COD'
UNION ALL BY NAME
SELECT *, NOT is_text OR NOT coalesce(list_contains(lengths, data_length), data_length <= 254) AS fails,
    data_length::VARCHAR AS observed
FROM facts JOIN sizes ON list_contains(tokens, token)
