WITH pieces AS (
    SELECT line_no, exported_at, schema_name, table_name, column_name,
        trim(unnest(string_split(constraints, ';')), :white_space) AS piece,
        generate_subscripts(string_split(constraints, ';'), 1) AS place
    FROM catalog
),
parsed AS (
    SELECT *, trim(split_part(piece, '(', 1), :white_space) AS name, upper(substr(piece, strpos(piece, '('))) AS details
    FROM pieces
    WHERE regexp_full_match(piece, '[^(' || :white_space || ']+[' || :white_space || ']*\([^)]*\)')
)
SELECT line_no, exported_at, schema_name, table_name, column_name,
    row_number() OVER (PARTITION BY schema_name, line_no, exported_at ORDER BY place)::INT AS pos,
    name AS constraint_name,
    list_filter(['PRIMARY KEY', 'FOREIGN KEY', 'UNIQUE'], lambda kind: contains(details, kind))[1] AS constraint_type,
    contains(details, 'ENABLED') AND NOT contains(details, 'DISABLED') AS enabled
FROM parsed
