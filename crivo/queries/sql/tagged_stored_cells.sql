-- A column of an empty table stays, as one row without a value.
SELECT * FROM (
    VALUES ('contribuinte', 'num_cpf', 'CPF'), ('nota_fiscal', 'num_cpf_destinatario', 'CPF'),
        ('contribuinte', 'num_cnpj', 'CNPJ'), ('nota_fiscal', 'num_cnpj_emitente', 'CNPJ'),
        ('contribuinte', 'num_cnpj', 'NUMERIC_CNPJ'), ('nota_fiscal', 'num_cnpj_emitente', 'NUMERIC_CNPJ'),
        ('contribuinte', 'dsc_email', 'EMAIL'), ('nota_fiscal', 'dsc_email_destinatario', 'EMAIL'),
        ('contribuinte', 'num_cep', 'CEP'), ('nota_fiscal', 'num_cep_entrega', 'CEP'), ('municipio', 'num_cep_sede', 'CEP'),
        ('contribuinte', 'num_telefone', 'TELEFONE'), ('contribuinte', 'num_celular', 'CELULAR'),
        ('contribuinte', 'dat_nascimento', 'DAT'), ('contribuinte', 'dat_cadastro', 'DAT'),
        ('nota_fiscal', 'dat_vencimento', 'DAT'), ('nota_fiscal', 'dat_emissao', 'DAT'),
        ('municipio', 'dat_instalacao', 'DAT')
) tags(table_name, column_name, semantic_tag)
LEFT JOIN stored_cells USING (table_name, column_name)
