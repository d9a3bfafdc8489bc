SELECT schema_name, table_name,
    list_filter(words, lambda word, i: length(word) > 2 AND list_position(words, word) = i AND word NOT IN
        ('COD', 'NUM', 'SEQ', 'DAT', 'DSC', 'NOM', 'VLR', 'QTD', 'TIP', 'SIT', 'STA', 'TXT'))[1:15] AS keywords
FROM (SELECT schema_name, table_name, flatten(list(tokens ORDER BY line_no)) AS words FROM column_facts GROUP BY ALL)
