SELECT DISTINCT seq_nota, cod_contribuinte, coalesce(dat_emissao, dat_recepcao)::DATE AS issue_day, column_name, valid,
    list_position(['num_cnpj_emitente', 'num_cpf_destinatario', 'dsc_email_destinatario', 'num_cep_entrega',
                   'dat_vencimento'], column_name) AS place
FROM stored_verdicts JOIN nota_fiscal ON row_key = seq_nota
WHERE place IS NOT NULL AND semantic_tag != 'NUMERIC_CNPJ'
