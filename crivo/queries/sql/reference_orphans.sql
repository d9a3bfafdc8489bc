SELECT line_no, r.table_name, r.column_name, referenced_table, count(child.row_key) - count(child.stored) AS null_rows,
    count(child.stored) AS checked_rows, count(child.stored) FILTER (parent.stored IS NULL) AS orphan_rows,
    count(DISTINCT child.stored) FILTER (parent.stored IS NULL) AS orphan_values
FROM inferred_references r
JOIN profile_tables own ON own.table_name = upper(r.table_name) AND own.column_name = referenced_column
JOIN profile_tables other ON other.table_name = referenced_table AND other.column_name = referenced_column
LEFT JOIN stored_cells child ON upper(child.table_name) = own.table_name AND upper(child.column_name) = referenced_column
LEFT JOIN (SELECT DISTINCT table_name, column_name, stored FROM stored_cells) parent
    ON upper(parent.table_name) = referenced_table AND parent.column_name = child.column_name AND parent.stored = child.stored
WHERE schema_name = 'tributario' AND is_fk
GROUP BY ALL
