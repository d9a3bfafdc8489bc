-- Dictionary lines with a valid owner, typed. Both the full export and the later ones pass through here.
WITH stripped AS (
    SELECT line_no, exported_at, constraints, col_comments, tab_comments,
        coalesce(trim(COLUMNS(* EXCLUDE (line_no, exported_at, constraints, col_comments, tab_comments)), :white_space), '')
    FROM raw_lines
),
numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(COLUMNS('^(data_length|data_scale|num_.*|avg_col_len|nullable|default_on_null)$'),
                                    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN trunc(try_cast(COLUMNS('^(data_length|data_scale|num_.*|avg_col_len|nullable|default_on_null)$')
                                AS DECIMAL(38, 12)))
        END AS "whole_\1"
    FROM stripped
)
SELECT
    line_no,
    lower(trim(regexp_replace(upper(owner), '[^0-9A-Z_]+', '_', 'g'), '_')) AS schema_name,
    exported_at,
    upper(owner) AS owner,
    table_name,
    column_name,
    data_type,
    coalesce(try_cast(whole_data_length AS BIGINT), 0) AS data_length,
    coalesce(try_cast(whole_data_scale AS BIGINT), 0) AS data_scale,
    upper(nullable) IN ('Y', 'YES', 'SIM', 'S', 'TRUE', 'VERDADE', 'VERDADEIRO', 'T', 'ON')
        OR coalesce(whole_nullable, 0) != 0 AS nullable,
    upper(default_on_null) IN ('Y', 'YES', 'SIM', 'S', 'TRUE', 'VERDADE', 'VERDADEIRO', 'T', 'ON')
        OR coalesce(whole_default_on_null, 0) != 0 AS default_on_null,
    coalesce(try_cast(whole_num_rows AS BIGINT), 0) AS num_rows,
    coalesce(try_cast(whole_num_nulls AS BIGINT), 0) AS num_nulls,
    coalesce(try_cast(whole_num_distinct AS BIGINT), 0) AS num_distinct,
    coalesce(try_cast(whole_avg_col_len AS BIGINT), 0) AS avg_col_len,
    constraints,
    col_comments,
    tab_comments,
    coalesce(contains(upper(constraints), 'PRIMARY KEY'), false) AS is_pk,
    coalesce(contains(upper(constraints), 'FOREIGN KEY'), false) AS is_fk,
    coalesce(contains(upper(constraints), 'UNIQUE'), false) AS is_unique
FROM numbers
WHERE lower(owner) NOT IN ('', 'nan')
