WITH commented AS (
    SELECT *, trim(tab_comments, :white_space) AS on_table, trim(col_comments, :white_space) AS on_column FROM catalog
),
own AS (
    SELECT schema_name, table_name, arg_min(owner, line_no) AS owner,
        coalesce(arg_min(on_table, line_no) FILTER (lower(on_table) NOT IN ('', 'nan', 'none', '<na>', 'null')), '')
            AS table_comment,
        coalesce(list(column_name ORDER BY line_no) FILTER (is_pk), []) AS primary_keys,
        coalesce(list(column_name ORDER BY line_no) FILTER (is_fk), []) AS foreign_keys
    FROM commented GROUP BY schema_name, table_name
),
comments AS (
    SELECT schema_name, table_name, list({'column_name': column_name, 'comment_text': latest} ORDER BY first_line) AS entries
    FROM (SELECT schema_name, table_name, column_name, min(line_no) AS first_line, arg_max(on_column, line_no) AS latest
          FROM commented WHERE lower(on_column) NOT IN ('', 'nan', 'none', '<na>', 'null') GROUP BY ALL)
    GROUP BY ALL
)
SELECT schema_name, table_name, owner, table_comment, table_role, primary_keys, foreign_keys, m.main_columns,
    r.related_tables, row_count, keywords, coalesce(entries, []) AS column_comments
FROM own
JOIN table_roles USING (schema_name, table_name)
JOIN main_columns m USING (schema_name, table_name)
JOIN related_tables r USING (schema_name, table_name)
JOIN table_keywords USING (schema_name, table_name)
LEFT JOIN comments USING (schema_name, table_name)
