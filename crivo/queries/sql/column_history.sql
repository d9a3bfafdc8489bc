-- Reads raw_lines from raw_lines_with_updates.
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY schema_name, table_name ORDER BY exported_at NULLS FIRST) AS export_no
    FROM typed_lines
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, column_name, exported_at ORDER BY line_no) = 1
),
runs AS (
    SELECT schema_name, table_name, column_name, data_type, data_length, data_scale, nullable, is_pk, is_fk, is_unique,
        run, min(export_no) AS first_no, max(export_no) + 1 AS next_no
    FROM (
        SELECT *, export_no - row_number() OVER (
            PARTITION BY schema_name, table_name, column_name, data_type, data_length, data_scale, nullable, is_pk, is_fk,
                is_unique
            ORDER BY export_no
        ) AS run
        FROM numbered
    )
    GROUP BY ALL
)
SELECT r.* EXCLUDE (run, first_no, next_no), e.*,
    row_number() OVER (PARTITION BY schema_name, table_name, column_name ORDER BY first_no)::INT AS version_no
FROM runs r, LATERAL (
    SELECT max(if(export_no = first_no, exported_at, NULL)) AS valid_from,
        max(if(export_no = next_no, exported_at, NULL)) AS valid_to,
        CASE WHEN max(export_no) < next_no THEN ''
            WHEN bool_or(export_no = next_no AND n.column_name = r.column_name) THEN 'CHANGED' ELSE 'DROPPED' END AS ended_by
    FROM numbered n WHERE n.schema_name = r.schema_name AND n.table_name = r.table_name
) e
