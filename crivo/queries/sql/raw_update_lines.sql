SELECT DISTINCT * FROM dictionary_updates
