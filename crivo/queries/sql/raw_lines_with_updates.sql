SELECT * FROM dictionary_export UNION ALL BY NAME SELECT DISTINCT * FROM dictionary_updates
