SELECT schema_name,
    count(DISTINCT upper(table_name)) AS target_tables,
    count(DISTINCT upper(table_name)) FILTER (availability = 'MISSING_SAMPLE') AS missing_tables,
    count(*) AS checks,
    count(*) FILTER (availability = 'MISSING_COLUMN') AS checks_without_column,
    count(*) FILTER (availability = 'NO_VALUES') AS checks_without_values,
    count(*) FILTER (availability = 'AVAILABLE') AS available_checks,
    available_checks / checks * 100 AS coverage
FROM candidate_availability GROUP BY schema_name
