WITH answered AS (
    SELECT line_no, schema_name, i.table_name, i.column_name, rule, error_text, coalesce(reply_text, '') AS reply
    FROM design_issues i
    LEFT JOIN comment_replies r ON upper(trim(r.owner, :white_space)) = i.owner
        AND upper(trim(r.table_name, :white_space)) = upper(i.table_name)
        AND upper(trim(r.column_name, :white_space)) IS NOT DISTINCT FROM if(rule = 'MQME027', NULL, upper(i.column_name))
    WHERE rule IN ('MQME008', 'MQME027')
    QUALIFY row_number() OVER (PARTITION BY schema_name, line_no, rule ORDER BY replied_at DESC, reply_id DESC) = 1
),
parsed AS (
    SELECT *, coalesce(nullif(regexp_extract(reply, '(?s)\{.*\}'), ''), reply) AS span,
        coalesce(trim(CASE WHEN NOT json_valid(span) THEN reply
            WHEN json_type(span, '$.comment') = 'VARCHAR' THEN json_extract_string(span, '$.comment') END, :white_space), '')
            AS suggested_value,
        trim(regexp_replace(error_text, '[' || :white_space || ']+', ' ', 'g'), ' ') AS error_line
    FROM answered
)
SELECT line_no, schema_name, table_name, column_name, rule, suggested_value,
    CASE WHEN suggested_value != '' THEN 'LLM' WHEN error_text != '' THEN 'LLM_ERROR' ELSE 'LLM_NO_RESULT' END
        AS suggested_source,
    if(suggested_source = 'LLM', 0.9, 0)::DOUBLE AS confidence,
    CASE WHEN suggested_source != 'LLM_ERROR' THEN '' WHEN length(error_line) <= 300 THEN error_line
        ELSE rtrim(left(error_line, 297), ' ') || '...' END AS detail
FROM parsed
