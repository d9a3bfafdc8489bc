SELECT row_seq, owner, table_name, row_number() OVER (PARTITION BY owner, table_name ORDER BY row_seq)::INT AS sample_no,
    coalesce((SELECT list({'column_name': column_key, 'cell_text': cell_text} ORDER BY place) FROM fetched_cells c
              WHERE c.row_seq = r.row_seq AND list_contains(scan_columns, column_key)), []) AS cells
FROM fetched_rows r JOIN scan_targets ON scope = owner AND table_key = table_name
QUALIFY sample_no <= 1000
