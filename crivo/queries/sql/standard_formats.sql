SELECT * FROM (
    VALUES (1, 'EMAIL', 'EMAIL|E_MAIL', 'regex', 'high', '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'),
        (2, 'CPF', 'CPF', 'document_validator', 'high', '^\d{11}$|^\d{3}\.\d{3}\.\d{3}-\d{2}$'),
        (3, 'CNPJ', 'CNPJ', 'document_validator', 'high', '^[A-Za-z0-9]{12}\d{2}$|^\d{14}$'),
        (4, 'CEP', 'CEP', 'numeric_string', 'high', '^\d{8}$|^\d{5}-\d{3}$'),
        (5, 'TELEFONE', 'TELEFONE|TEL|FONE', 'numeric_string', 'high', '^\d{10,11}$|^\(\d{2}\)\d{4,5}-\d{4}$'),
        (6, 'CELULAR', 'CELULAR|CEL', 'numeric_string', 'high', '^\d{10,11}$|^\(\d{2}\)\d{4,5}-\d{4}$'),
        (7, 'DAT', 'DAT|DATA|DT', 'date_string', 'medium', '^\d{4}-\d{2}-\d{2}$|^\d{2}/\d{2}/\d{4}$')
) formats(precedence, semantic_tag, words, rule_type, priority, expected_format)
