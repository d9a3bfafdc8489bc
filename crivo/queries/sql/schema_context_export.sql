-- All but the time of writing.
-- Reads catalog from kept_catalog.
SELECT schema_name, owner, table_entries, column_entries, referencing_columns, related_links, comment_chars
FROM (SELECT schema_name, count(*) AS table_entries, sum(len(related_tables))::BIGINT AS related_links,
          sum(length(table_comment))::BIGINT AS comment_chars FROM table_context GROUP BY ALL)
JOIN (SELECT schema_name, arg_min(owner, line_no) AS owner, count(*) AS column_entries,
          count(referenced_table) AS referencing_columns FROM column_context GROUP BY ALL) USING (schema_name)
