WITH trimmed AS (
    SELECT contact_type_key,
           regexp_replace(origem, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS origem,
           regexp_replace(descricao, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS descricao
    FROM dim_contact_type
), pairs AS (
    SELECT origem, descricao, row_number() OVER (ORDER BY min(contact_type_key))::INT AS contact_type_id
    FROM trimmed GROUP BY origem, descricao
)
SELECT t.*, contact_type_id
FROM trimmed t JOIN pairs p ON t.origem IS NOT DISTINCT FROM p.origem AND t.descricao IS NOT DISTINCT FROM p.descricao
