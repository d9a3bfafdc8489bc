SELECT row_seq, place, scope, table_key, fetched_at, upper(trim(cell.column_name, :white_space)) AS column_key,
    cell.cell_text, trim(cell.cell_text, :white_space) AS stripped,
    CASE WHEN lower(stripped) NOT IN ('', 'nan', 'null', 'none') THEN stripped END AS value
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM fetched_rows)
WHERE cell.column_name IS NOT NULL
