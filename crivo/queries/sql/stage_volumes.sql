-- Reads catalog from kept_catalog.
SELECT * FROM (VALUES
    ('run', '', '', NULL),
    ('metadata.load', '', '', (SELECT count(*) FROM catalog_normalize)),
    ('samples.load', '', '', (
        SELECT count(*) FROM fetched_rows SEMI JOIN scan_targets ON scope = owner AND table_key = table_name
    )),
    ('report.write', 'issues_metadados', 'SCHEMA_METADATA', (SELECT count(*) FROM catalog)),
    ('report.write', 'issues_metadados', 'DATA_QUALITY_RULE_CANDIDATES', (SELECT count(*) FROM rule_candidates)),
    ('report.write', 'issues_metadados', 'METADATA_MEASURES', (SELECT count(*) FROM table_measures)),
    ('report.write', 'issues_metadados', 'METADATA_ISSUES', (SELECT count(*) FROM design_issues)),
    ('report.write', 'issues_metadados', 'METADATA_METRICS', (SELECT count(*) FROM metadata_indicators)),
    ('report.write', 'issues_dados', 'DATA_QUALITY_RULE_CANDIDATES', (SELECT count(*) FROM rule_candidates)),
    ('report.write', 'issues_dados', 'DATA_QUALITY_METRICS', (SELECT count(*) FROM data_audit_report)),
    ('report.write', 'issues_dados', 'DATA_QUALITY_ISSUES', (SELECT count(*) FROM data_audit_report WHERE issue != ''))
) volumes(stage, report, section, row_count)
