-- Reads catalog from kept_catalog.
SELECT schema_name,
    count(DISTINCT table_name) AS input_tables,
    count(*) AS input_columns,
    (SELECT count(*) FROM design_issues s WHERE s.schema_name = a.schema_name) AS metadata_issue_rows,
    count(*) FILTER (format_candidate) AS format_columns,
    count(*) FILTER (redundancy_candidate) AS redundancy_columns,
    count(*) FILTER (format_candidate OR redundancy_candidate) AS candidate_columns,
    (SELECT count(DISTINCT (scope, table_key)) FROM fetched_rows
     WHERE scope = upper(a.schema_name) OR scope IN (SELECT owner FROM catalog s WHERE s.schema_name = a.schema_name))
        AS sample_tables,
    (SELECT count(*) FROM data_audit_report s WHERE s.schema_name = a.schema_name) AS metric_rows,
    (SELECT count(*) FROM data_audit_report s WHERE s.schema_name = a.schema_name AND issue != '') AS data_issue_rows
FROM annotated_catalog a GROUP BY schema_name
