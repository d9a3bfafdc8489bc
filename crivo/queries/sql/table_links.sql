SELECT DISTINCT schema_name, upper(table_name) AS source, unnest(r.related_tables) AS target FROM related_tables r
