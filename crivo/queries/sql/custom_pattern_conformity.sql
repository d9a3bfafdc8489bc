WITH tagged AS (
    SELECT *, list_filter(['PLACA', 'UF', 'PROTOCOLO'],
                          lambda tag: list_contains(regexp_extract_all(column_key, '[A-Z0-9]+'), tag))[1] AS semantic_tag
    FROM fetched_cells
)
SELECT scope AS owner, table_key AS table_name, column_key AS column_name, semantic_tag, count(value) AS evaluated_rows,
    count(*) FILTER (regexp_full_match(value, CASE semantic_tag WHEN 'PLACA' THEN '[A-Z]{3}-?[0-9][A-Z0-9][0-9]{2}'
        WHEN 'UF' THEN '[A-Z]{2}' ELSE '[0-9]{4}/[0-9]{6}' END)) AS valid_rows,
    evaluated_rows - valid_rows AS invalid_rows, if(evaluated_rows = 0, 0, (1 - invalid_rows / evaluated_rows) * 100) AS score
FROM tagged WHERE semantic_tag IS NOT NULL
GROUP BY scope, table_key, column_key, semantic_tag
