SELECT c.* EXCLUDE (exported_at),
    if(num_rows = 0, 0, num_nulls / num_rows * 100) AS null_percent,
    f.semantic_tag IS NOT NULL AS format_candidate,
    coalesce(f.semantic_tag, '') AS semantic_tag,
    coalesce(f.rule_type, '') AS format_rule_type,
    coalesce(f.priority, '') AS format_priority,
    coalesce(f.expected_format, '') AS expected_format,
    r.calculation_method IS NOT NULL AS redundancy_candidate,
    coalesce(r.calculation_method, '') AS redundancy_method
FROM catalog c
LEFT JOIN format_candidates f USING (schema_name, line_no)
LEFT JOIN redundancy_candidates r USING (schema_name, line_no)
