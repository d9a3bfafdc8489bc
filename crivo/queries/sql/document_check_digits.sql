-- Reads tagged_values from taxpayer_documents.
SELECT cod_contribuinte, semantic_tag AS kind, cleaned, check_digits,
    CASE WHEN length(cleaned) = len(weights) + 2 THEN right(cleaned, 2) = check_digits END AS digits_match
FROM verdicts
