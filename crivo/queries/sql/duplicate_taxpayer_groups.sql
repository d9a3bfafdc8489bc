WITH RECURSIVE held AS (
    SELECT row_key AS member, semantic_tag || if(semantic_tag = 'EMAIL', lower(value), cleaned) AS identifier
    FROM stored_verdicts WHERE table_name = 'contribuinte' AND semantic_tag IN ('CPF', 'CNPJ', 'EMAIL') AND valid
),
links AS (SELECT member, min(member) OVER (PARTITION BY identifier) AS other FROM held),
both_ways AS (SELECT member, other FROM links UNION SELECT other, member FROM links),
reached(member, label) AS (
    SELECT member, member FROM both_ways
    UNION SELECT other, label FROM reached JOIN both_ways USING (member) WHERE label < other
)
SELECT member AS cod_contribuinte, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM reached GROUP BY member
QUALIFY group_size > 1
