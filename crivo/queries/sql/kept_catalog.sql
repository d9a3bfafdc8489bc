WITH patterns AS (
    SELECT
        CASE WHEN contains(exclusion, '.') THEN upper(trim(split_part(exclusion, '.', 1), :white_space)) ELSE '' END AS scope,
        upper(trim(substr(exclusion, strpos(exclusion, '.') + 1), :white_space)) AS fragment
    FROM table_exclusions
)
SELECT * FROM typed_lines
WHERE NOT EXISTS (
    SELECT 1 FROM patterns WHERE fragment != '' AND scope IN ('', '*', owner) AND contains(upper(table_name), fragment)
)
