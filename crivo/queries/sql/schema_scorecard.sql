-- Reads catalog from kept_catalog.
WITH design AS (SELECT schema_name, dimension, avg(score) AS design_score FROM metadata_indicators GROUP BY ALL),
pooled AS (
    SELECT d.schema_name, dimension, design_score, count(*) FILTER (status != 'NOT_AVAILABLE') AS checks,
        count(*) FILTER (status = 'NOT_AVAILABLE') AS unavailable_checks,
        coalesce(sum(evaluated_rows), 0)::BIGINT AS evaluated_rows, coalesce(sum(invalid_rows), 0)::BIGINT AS invalid_rows
    FROM design d LEFT JOIN data_audit_report m ON m.schema_name = d.schema_name
        AND metric = CASE dimension WHEN 'Consistency' THEN 'Format Conformity' WHEN 'Uniqueness' THEN 'Redundancy detection' END
    GROUP BY ALL
)
SELECT *, (1 - invalid_rows / nullif(evaluated_rows, 0)) * 100 AS content_score FROM pooled
