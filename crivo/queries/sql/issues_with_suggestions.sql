WITH fixes AS (
    SELECT * FROM suggest_comments
    UNION ALL BY NAME SELECT * FROM suggest_column_prefixes
    UNION ALL BY NAME SELECT * FROM suggest_singular_names
    UNION ALL BY NAME SELECT * FROM suggest_shorter_names
    UNION ALL BY NAME SELECT * FROM suggest_constraint_names
    UNION ALL BY NAME SELECT *, '0' AS suggested_value, 0.6::DOUBLE AS confidence FROM negative_statistic_issues
)
SELECT i.*, upper(i.data_type) AS column_type, coalesce(suggested_value, '') AS suggested_value,
    coalesce(suggested_source, if(confidence > 0, 'RULES', '')) AS suggested_source, coalesce(confidence, 0) AS confidence,
    coalesce(detail, '') AS detail
FROM metadata_issues i LEFT JOIN fixes USING (schema_name, line_no, rule)
