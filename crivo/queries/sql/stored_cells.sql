-- Every cell of the stored tables as text, with its row's first column as row_key.
WITH cells AS (
    SELECT 'contribuinte' AS table_name, * FROM (SELECT cod_contribuinte AS row_key, COLUMNS(*)::VARCHAR FROM contribuinte)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
    UNION ALL
    SELECT 'nota_fiscal', * FROM (SELECT seq_nota AS row_key, COLUMNS(*)::VARCHAR FROM nota_fiscal)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
    UNION ALL
    SELECT 'municipio', * FROM (SELECT cod_municipio AS row_key, COLUMNS(*)::VARCHAR FROM municipio)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
)
SELECT *,
    CASE WHEN column_name IN ('dat_cadastro', 'dat_emissao', 'dat_recepcao')
        THEN left(regexp_replace(stored, ' 00:00:00$', ''), 19) ELSE trim(stored, :white_space) END AS stripped,
    CASE WHEN lower(stripped) NOT IN ('', 'nan', 'null', 'none') THEN stripped END AS value
FROM cells
