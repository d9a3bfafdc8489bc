WITH on_tables AS (
    SELECT *, 'MQME012' AS rule FROM first_lines
    WHERE upper(table_name) LIKE '%S' AND upper(table_name) NOT IN
        ('DAS', 'INS', 'SUBS', 'ICMS', 'FIS', 'BUS', 'CBS', 'IBS', 'PIS', 'COFINS', 'ISS', 'HORAS_EXTRAS', 'DIAS')
    UNION ALL BY NAME
    SELECT *, 'MQME013' AS rule, length(table_name)::VARCHAR AS observed, '30' AS expected FROM first_lines
    WHERE length(table_name) > 30
    UNION ALL BY NAME
    SELECT *, 'MQME027' AS rule FROM first_lines
    WHERE lower(trim(coalesce(tab_comments, ''), :white_space)) IN ('', 'nan', '<na>', 'none', 'null', 'n/a', 'na')
    UNION ALL BY NAME
    SELECT *, 'MQRL011' AS rule FROM catalog WINDOW t AS (PARTITION BY schema_name, table_name, exported_at)
    QUALIFY line_no = min(line_no) OVER t AND NOT bool_or(is_pk) OVER t
    UNION ALL BY NAME
    SELECT *, 'MQRL012' AS rule FROM catalog WINDOW u AS (PARTITION BY schema_name, table_name, exported_at)
    QUALIFY line_no = min(line_no) OVER u AND NOT bool_or(is_pk OR is_unique) OVER u
),
found AS (
    SELECT * REPLACE ('' AS column_name, if(rule = 'MQME012', data_type, '') AS data_type) FROM on_tables
    UNION ALL BY NAME
    SELECT *, 'MQME014' AS rule FROM catalog
    WHERE left(upper(column_name), 4) NOT IN ('COD_', 'DAT_', 'DSC_', 'NOM_', 'NUM_', 'QTD_', 'SEQ_', 'SIT_',
                                              'STA_', 'TXT_', 'TIP_', 'TOT_', 'VLR_', 'BIN_', 'HOR_', 'XML_')
    UNION ALL BY NAME
    SELECT *, 'MQME015' AS rule, length(column_name)::VARCHAR AS observed, '30' AS expected FROM catalog
    WHERE length(column_name) > 30
    UNION ALL BY NAME
    SELECT *, 'MQME008' AS rule FROM catalog
    WHERE lower(trim(coalesce(col_comments, ''), :white_space)) IN ('', 'nan', '<na>', 'none', 'null', 'n/a', 'na')
    UNION ALL BY NAME
    SELECT *, names[1] AS constraint_name FROM checked_constraint_names
    WHERE NOT list_bool_or(list_transform(names, lambda name: CASE rule
        WHEN 'MQME009' THEN starts_with(upper(name), 'PK_')
        WHEN 'MQME010' THEN starts_with(upper(name), 'FK_')
        ELSE regexp_matches(upper(name), '_UK[0-9]*$') END))
    UNION ALL BY NAME
    SELECT *, 'MQRL013' AS rule FROM column_facts WHERE is_identifier AND NOT (is_pk OR is_fk OR is_unique)
    UNION ALL BY NAME
    SELECT *, 'MQRL014' AS rule FROM type_tests WHERE fails
    UNION ALL BY NAME
    SELECT *, 'MQME020' AS rule FROM catalog WHERE data_scale < 0
    UNION ALL BY NAME
    SELECT *, 'MQME021' AS rule FROM catalog WHERE num_distinct < 0
)
SELECT line_no, schema_name, owner, table_name, column_name, rule, coalesce(constraint_name, '') AS constraint_name,
    coalesce(observed, '') AS observed, coalesce(expected, '') AS expected, data_type, token, exported_at
FROM found
