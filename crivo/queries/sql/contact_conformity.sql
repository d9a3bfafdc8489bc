SELECT * FROM stored_conformity WHERE semantic_tag IN ('EMAIL', 'CEP', 'TELEFONE', 'CELULAR')
