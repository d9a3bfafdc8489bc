SELECT *,
    regexp_extract_all(upper(column_name), '[A-Z0-9]+') AS tokens,
    upper(data_type) AS type_name,
    type_name IN ('CHAR', 'NCHAR', 'VARCHAR', 'VARCHAR2', 'NVARCHAR', 'NVARCHAR2', 'CLOB', 'TEXT', 'LONG') AS is_text,
    type_name IN ('DATE', 'DATETIME', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE', 'TIMESTAMP WITH LOCAL TIME ZONE') AS is_date,
    type_name IN ('NUMBER', 'INTEGER', 'INT', 'SMALLINT', 'BIGINT', 'FLOAT', 'DECIMAL', 'NUMERIC', 'BINARY_FLOAT',
                  'BINARY_DOUBLE') AS is_numeric,
    list_has_any(tokens, ['ID', 'COD', 'CPF', 'CNPJ', 'CEP', 'EMAIL', 'PLACA', 'RENAVAM', 'CHASSI', 'MATRICULA',
                          'PROTOCOLO']) AS is_identifier
FROM catalog
