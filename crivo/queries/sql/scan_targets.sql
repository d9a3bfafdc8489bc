SELECT *, 'SELECT * FROM ' || owner || '.' || table_name || ' FETCH FIRST 1000 ROWS ONLY' AS sample_query
FROM (
    SELECT owner, upper(table_name) AS table_name, list_sort(list(DISTINCT upper(column_name))) AS scan_columns,
        count(*) AS checks
    FROM rule_candidates WHERE calculation_method = 'DATA_SCAN_REQUIRED' GROUP BY ALL
)
