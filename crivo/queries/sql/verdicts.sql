-- Adds to each value with a semantic_tag whether it is valid, and for tax IDs the check digits it should have.
WITH cleaned_values AS (
    SELECT *,
        upper(regexp_replace(value, if(semantic_tag = 'CNPJ', '[^0-9A-Za-z]', '[^0-9]'), '', 'g')) AS cleaned,
        CASE WHEN semantic_tag = 'CPF' THEN [10, 9, 8, 7, 6, 5, 4, 3, 2]
            WHEN semantic_tag LIKE '%CNPJ' THEN [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2] END AS weights
    FROM tagged_values
),
first_digits AS (
    SELECT *, list_sum(list_transform(weights, lambda w, i: w * (ascii(cleaned[i]) - 48))) % 11 AS first_rest,
        left(cleaned, len(weights)) || if(first_rest < 2, 0, 11 - first_rest) AS extended
    FROM cleaned_values
),
second_digits AS (
    SELECT *,
        list_sum(list_transform([weights[1] + 1] || weights, lambda w, i: w * (ascii(extended[i]) - 48))) % 11 AS rest,
        CASE WHEN length(cleaned) - len(weights) IN (0, 2) THEN right(extended, 1) || if(rest < 2, 0, 11 - rest)
        END AS check_digits
    FROM first_digits
)
SELECT v.*,
    CASE WHEN value IS NULL THEN NULL
        WHEN weights IS NULL THEN regexp_full_match(value, f.expected_format)
        ELSE length(cleaned) = len(weights) + 2 AND right(cleaned, 2) = check_digits
            AND cleaned != repeat(cleaned[1], length(cleaned))
    END AS valid
FROM second_digits v LEFT JOIN standard_formats f USING (semantic_tag)
