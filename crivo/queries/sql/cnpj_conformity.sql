SELECT a.* EXCLUDE (semantic_tag), n.valid_rows AS numeric_valid_rows
FROM stored_conformity a JOIN stored_conformity n USING (table_name, column_name)
WHERE a.semantic_tag = 'CNPJ' AND n.semantic_tag = 'NUMERIC_CNPJ'
