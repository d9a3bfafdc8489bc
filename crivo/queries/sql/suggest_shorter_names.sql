SELECT line_no, schema_name, table_name, column_name, rule,
    left(coalesce(array_to_string([
        CASE WHEN word = 'QUANTIDADE' THEN 'QTD' WHEN word = 'DESCRICAO' THEN 'DSC'
            WHEN word IN ('DATA', 'INFORMACAO', 'INFORMACOES', 'NUMERO', 'CATEGORIA', 'REFERENCIA', 'DOCUMENTO', 'PROCESSO',
                          'CODIGO', 'HISTORICO', 'PERCENTUAL', 'SITUACAO', 'STATUS') THEN left(word, 3)
            ELSE word END
        FOR word IN string_split(upper(if(rule = 'MQME013', table_name, column_name)), '_') IF word != ''
    ], '_'), ''), 30) AS suggested_value,
    0.6::DOUBLE AS confidence
FROM design_issues WHERE rule IN ('MQME013', 'MQME015')
