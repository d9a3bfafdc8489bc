SELECT row_seq, upper(trim(owner, :white_space)) AS scope, upper(trim(table_name, :white_space)) AS table_key,
    fetched_at, cells
FROM sample_rows
