WITH sizes AS (
    SELECT schema_name, table_name, count(*) AS catalog_rows, count(*) FILTER (is_pk) AS pk_columns,
        count(*) FILTER (is_fk) AS fk_columns, max(num_rows) AS row_count,
        regexp_extract_all(upper(table_name), '[A-Z0-9]+') AS words,
        bool_or(left(upper(column_name), 4) IN ('DAT_', 'VLR_', 'STA_', 'SIT_')) AS has_events
    FROM catalog GROUP BY schema_name, table_name
)
SELECT * EXCLUDE (words, has_events),
    CASE WHEN list_has_any(words, ['LOG', 'AUDIT', 'AUDITORIA', 'HIST', 'HISTORICO', 'TRILHA']) THEN 'log'
        WHEN list_has_any(words, ['ITEM', 'DET', 'DETALHE']) THEN 'detalhe'
        WHEN list_has_any(words, ['TIPO', 'STATUS', 'SITUACAO', 'UF', 'MUNICIPIO', 'CATEGORIA', 'PARAMETRO']) THEN 'referencia'
        WHEN list_has_any(words, ['RESUMO', 'AGREGADO', 'TOTAL', 'INDICADOR', 'SUMARIO']) THEN 'agregacao'
        WHEN fk_columns >= 2 AND catalog_rows - fk_columns - pk_columns <= 2 THEN 'associacao'
        WHEN fk_columns >= 1 AND has_events THEN 'transacao'
        WHEN row_count <= 200 AND fk_columns = 0 THEN 'referencia'
        ELSE 'cadastro' END AS table_role
FROM sizes
