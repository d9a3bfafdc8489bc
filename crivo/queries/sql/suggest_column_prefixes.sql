WITH named AS (
    SELECT *, upper(column_name) AS name, if(strpos(name, '_') = 4, substr(name, 5), name) AS base,
        upper(data_type) AS type_name, name = 'DATA' AND table_name != '' AS bare_date
    FROM design_issues WHERE rule = 'MQME014'
)
SELECT line_no, schema_name, table_name, column_name, rule,
    CASE WHEN name = '' THEN '' WHEN bare_date THEN 'DAT_' || upper(table_name) ELSE CASE
        WHEN type_name = 'NUMBER' THEN 'NUM'
        WHEN type_name IN ('DATE', 'TIMESTAMP') THEN 'DAT'
        WHEN type_name IN ('CHAR', 'NCHAR', 'VARCHAR2', 'NVARCHAR2') THEN 'DSC'
        WHEN type_name = 'CLOB' THEN 'TXT'
        WHEN type_name IN ('RAW', 'BLOB') THEN 'BIN'
        WHEN base LIKE '%COD%' OR base LIKE '%ID%' THEN 'COD'
        WHEN base LIKE '%NOM%' THEN 'NOM'
        WHEN base LIKE '%QTD%' OR base LIKE '%QUANT%' THEN 'QTD'
        WHEN base LIKE '%DATA%' OR base LIKE '%DT%' THEN 'DAT'
        WHEN base LIKE '%HORA%' OR base LIKE '%HR%' THEN 'HOR'
        WHEN base LIKE '%SIT%' THEN 'SIT'
        WHEN base LIKE '%STATUS%' THEN 'STA'
        WHEN base LIKE '%DESC%' THEN 'DSC'
        WHEN base LIKE '%TXT%' THEN 'TXT'
        WHEN base LIKE '%VALOR%' OR base LIKE '%VL%' THEN 'VLR'
        WHEN base LIKE '%TOTAL%' THEN 'TOT'
        WHEN base LIKE '%TIPO%' THEN 'TIP'
        WHEN base LIKE '%SEQ%' THEN 'SEQ'
        ELSE 'TXT' END || '_' || base END AS suggested_value,
    CASE WHEN name = '' THEN 0 WHEN bare_date THEN 0.9 ELSE 0.85 END::DOUBLE AS confidence
FROM named
