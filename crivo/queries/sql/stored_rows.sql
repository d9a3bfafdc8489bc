-- The stored tables in the shape of fetched rows, one row per cell.
SELECT row_key AS row_seq, 'TRIBUTARIO' AS scope, upper(table_name) AS table_key, NULL::TIMESTAMP AS fetched_at,
    [{'column_name': column_name, 'cell_text': stripped}] AS cells
FROM stored_cells
