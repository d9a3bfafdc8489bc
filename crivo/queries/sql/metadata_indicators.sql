WITH ratios(indicator, dimension, over_code, under_code) AS (
    VALUES ('MQID001', 'Consistency', 'MQME012', 'MQME001'), ('MQID002', 'Consistency', 'MQME013', 'MQME001'),
        ('MQID003', 'Consistency', 'MQME014', 'MQME002'), ('MQID004', 'Consistency', 'MQME015', 'MQME002'),
        ('MQID005', 'Completeness', 'MQME008', 'MQME002'), ('MQID006', 'Consistency', 'MQME009', 'MQME003'),
        ('MQID007', 'Consistency', 'MQME010', 'MQME004'), ('MQID008', 'Consistency', 'MQME011', 'MQME005'),
        ('MQID009', 'Uniqueness', 'MQME021', 'MQME002'), ('MQID010', 'Completeness', 'MQME019', 'MQME018'),
        ('MQID011', 'Consistency', 'MQME022', 'MQME001'), ('MQID012', 'Consistency', 'MQME024', 'MQME023'),
        ('MQID013', 'Consistency', 'MQME026', 'MQME025'), ('MQID014', 'Completeness', 'MQME027', 'MQME001')
)
SELECT d.schema_name, indicator, dimension, coalesce(n.value, i.issues, 0) AS numerator, d.value AS denominator,
    if(denominator = 0, 0, (1 - numerator / denominator) * 100) AS score
FROM ratios
JOIN metadata_measures d ON d.measure = under_code
LEFT JOIN metadata_measures n ON n.schema_name = d.schema_name AND n.measure = over_code
LEFT JOIN issue_counts i ON i.schema_name = d.schema_name AND i.rule = over_code
