-- A column of an empty table stays, as one row without a value.
SELECT * FROM (
    SELECT 'contribuinte', unnest(['nom_contribuinte', 'dsc_email', 'dsc_logradouro', 'nom_bairro', 'txt_observacao'])
    UNION ALL
    SELECT 'nota_fiscal', unnest(['nom_destinatario', 'dsc_email_destinatario', 'dsc_produto', 'txt_complemento'])
) descriptive(table_name, column_name)
LEFT JOIN stored_cells USING (table_name, column_name)
