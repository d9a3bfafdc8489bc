-- All but the prompt and its key, whose wording is free.
SELECT min(line_no) AS line_no, schema_name,
    if(length(table_name) > 80, rtrim(left(table_name, 77), :white_space) || '...', table_name) AS table_name,
    if(length(owner) > 60, rtrim(left(owner, 57), :white_space) || '...', owner) AS owner,
    if(length(table_comment) > 240, rtrim(left(table_comment, 237), :white_space) || '...', table_comment) AS table_comment,
    table_role,
    [if(length(n) > 80, rtrim(left(n, 77), :white_space) || '...', n) FOR n IN primary_keys[1:5]] AS primary_keys,
    [if(length(n) > 80, rtrim(left(n, 77), :white_space) || '...', n) FOR n IN foreign_keys[1:5]] AS foreign_keys,
    [if(length(n) > 80, rtrim(left(n, 77), :white_space) || '...', n) FOR n IN main_columns[1:6]] AS main_columns,
    [if(length(n) > 80, rtrim(left(n, 77), :white_space) || '...', n) FOR n IN related_tables[1:6]] AS related_tables,
    row_count,
    [if(length(n) > 40, left(n, 37) || '...', n) FOR n IN keywords[1:12]] AS keywords,
    [{
        'column_name': if(length(c.column_name) > 80, rtrim(left(c.column_name, 77), :white_space) || '...', c.column_name),
        'comment_text': if(length(c.comment_text) > 180, rtrim(left(c.comment_text, 177), :white_space) || '...', c.comment_text)
    } FOR c IN column_comments[1:8]] AS column_comments
FROM table_context
JOIN (SELECT line_no, schema_name, table_name FROM design_issues WHERE rule = 'MQME027') USING (schema_name, table_name)
GROUP BY ALL
