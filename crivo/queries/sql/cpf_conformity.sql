SELECT * EXCLUDE (semantic_tag) FROM stored_conformity WHERE semantic_tag = 'CPF'
