SELECT line_no, schema_name, table_name, column_name, semantic_tag, rule_type, priority, expected_format
FROM column_facts
JOIN (SELECT *, unnest(string_split(words, '|')) AS word FROM standard_formats)
    ON contains('_' || array_to_string(tokens, '_') || '_', '_' || word || '_')
WHERE is_text OR is_date
QUALIFY row_number() OVER (PARTITION BY schema_name, line_no ORDER BY precedence) = 1
