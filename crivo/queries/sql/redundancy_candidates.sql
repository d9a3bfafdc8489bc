SELECT line_no, schema_name, table_name, column_name,
    if(num_rows > 0, 'METADATA_STATISTICS', 'DATA_SCAN_REQUIRED') AS calculation_method
FROM column_facts
WHERE (is_text OR type_name = 'XMLTYPE') AND NOT is_pk AND NOT is_unique
    AND list_has_any(tokens, ['NOM', 'NOME', 'DSC', 'DESC', 'DESCR', 'TXT', 'TEXTO', 'END', 'ENDERECO', 'LOGRADOURO',
                              'BAIRRO', 'CIDADE', 'MUNICIPIO', 'UF', 'EMAIL', 'IP', 'FONE', 'TELEFONE', 'CEL', 'CELULAR'])
    AND NOT list_has_any(tokens, ['COD', 'ID', 'CPF', 'CNPJ', 'CEP', 'DAT', 'DATA', 'DT', 'NUM', 'SEQ', 'QTD', 'TOT',
                                  'VLR', 'SIT', 'STA', 'TIP', 'PK', 'FK', 'UK'])
