WITH tried AS (
    SELECT i.line_no, i.schema_name, i.table_name, i.column_name, expected, row_seq, place, value,
        NOT CASE expected
            WHEN 'DATE/TIMESTAMP' THEN
                regexp_full_match(value, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND coalesce(year(try_strptime(left(value, 10), ['%Y-%m-%d', '%d/%m/%Y'])) > 0, false)
            WHEN 'numeric' THEN regexp_full_match(value, '[+-]?\d+(\.\d+)?')
            WHEN 'numeric scale in [0]' THEN regexp_full_match(value, '[+-]?\d+(\.0+)?')
            WHEN 'CHAR/VARCHAR2(1) or NUMBER(1,0)' THEN length(value) = 1
            ELSE length(value) <= regexp_extract(expected, '(\d+)\D*$', 1)::INT
        END AND value IS NOT NULL AS blocks
    FROM design_issues i
    LEFT JOIN fetched_cells ON scope = owner AND table_key = upper(i.table_name) AND column_key = upper(i.column_name)
    WHERE rule = 'MQRL014'
)
SELECT line_no, schema_name, table_name, column_name, expected, count(value) AS evaluated_rows,
    count(*) FILTER (blocks) AS blocking_rows, first(value ORDER BY row_seq, place) FILTER (blocks) AS first_blocker,
    CASE WHEN evaluated_rows = 0 THEN 'UNKNOWN' WHEN blocking_rows > 0 THEN 'BLOCKED' ELSE 'READY' END AS verdict
FROM tried GROUP BY line_no, schema_name, table_name, column_name, expected
