SELECT schema_name, NULL AS table_name, measure, category, value::VARCHAR AS value FROM metadata_measures
UNION ALL
SELECT schema_name, table_name, 'MQME007', 'RAW', table_rows::VARCHAR FROM table_volume_and_nulls
UNION ALL
SELECT schema_name, table_name, 'MQME019', 'DERIVED', printf('%.2f', null_percent) FROM table_volume_and_nulls
WHERE null_percent IS NOT NULL
