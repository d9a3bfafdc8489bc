WITH named AS (
    SELECT *, upper(table_name) AS name, string_split(name, '_')[-1] AS word FROM design_issues WHERE rule = 'MQME012'
)
SELECT line_no, schema_name, table_name, rule,
    CASE WHEN singular_word IS NOT NULL THEN left(name, -length(word)) || singular_word
        WHEN word LIKE '%OES' OR word LIKE '%AES' THEN left(name, -3) || 'AO'
        WHEN word LIKE '%AIS' THEN left(name, -3) || 'AL'
        WHEN word LIKE '%NS' THEN left(name, -2) || 'M'
        WHEN word LIKE '%ORES' THEN left(name, -2)
        WHEN word LIKE '%IES' THEN left(name, -3) || 'Y'
        WHEN word LIKE '%SS' THEN name
        ELSE left(name, -1) END AS suggested_value,
    0.9::DOUBLE AS confidence
FROM named LEFT JOIN irregular_plurals ON plural_word = word
