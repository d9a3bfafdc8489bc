-- All but the prompt and its key, whose wording is free.
WITH cut AS (
    SELECT * EXCLUDE (line_no) REPLACE (
        if(length(table_name) > 80, rtrim(left(table_name, 77), :white_space) || '...', table_name) AS table_name,
        if(length(column_name) > 80, rtrim(left(column_name, 77), :white_space) || '...', column_name) AS column_name,
        if(length(owner) > 60, rtrim(left(owner, 57), :white_space) || '...', owner) AS owner,
        if(length(table_comment) > 240, rtrim(left(table_comment, 237), :white_space) || '...', table_comment)
            AS table_comment,
        if(length(data_type) > 40, rtrim(left(data_type, 37), :white_space) || '...', data_type) AS data_type,
        if(length(referenced_table) > 80, rtrim(left(referenced_table, 77), :white_space) || '...', referenced_table)
            AS referenced_table,
        if(length(referenced_column) > 80, rtrim(left(referenced_column, 77), :white_space) || '...', referenced_column)
            AS referenced_column,
        list_transform(neighbors, lambda n: if(length(n) > 60, rtrim(left(n, 57), :white_space) || '...', n)) AS neighbors
    ), c.table_name AS whole_table, c.column_name AS whole_column
    FROM column_context c
    QUALIFY line_no = min(line_no) OVER (PARTITION BY schema_name, c.table_name, c.column_name)
)
SELECT min(i.line_no) AS line_no, cut.* EXCLUDE (whole_table, whole_column), count(*) AS issues
FROM design_issues i
JOIN cut ON cut.schema_name = i.schema_name AND whole_table = i.table_name AND whole_column = i.column_name
WHERE rule = 'MQME008'
GROUP BY ALL
