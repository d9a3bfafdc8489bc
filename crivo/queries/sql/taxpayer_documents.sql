SELECT cod_contribuinte, 'CPF' AS semantic_tag, num_cpf AS value FROM contribuinte WHERE num_cpf IS NOT NULL
UNION ALL
SELECT cod_contribuinte, 'CNPJ', num_cnpj FROM contribuinte WHERE num_cnpj IS NOT NULL
