SELECT line_no, schema_name, table_name, column_name, owner, data_type, 'Format Conformity' AS metric,
    'Consistency' AS dimension, semantic_tag, format_rule_type AS rule_type, expected_format, format_priority AS priority,
    'DATA_SCAN_REQUIRED' AS calculation_method, num_rows, num_nulls, num_distinct
FROM annotated_catalog WHERE format_candidate
UNION ALL
SELECT line_no, schema_name, table_name, column_name, owner, data_type, 'Redundancy detection',
    'Uniqueness', '', 'duplicate_ratio', '', 'medium', redundancy_method, num_rows, num_nulls, num_distinct
FROM annotated_catalog WHERE redundancy_candidate
