WITH applicants AS (
    SELECT *, count(*) OVER (PARTITION BY vag_id) AS size
    FROM (SELECT DISTINCT vag_id, usr_id FROM applies_src WHERE vag_id IS NOT NULL AND usr_id IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.vag_id, b.vag_id AS other_vag_id, count(*) AS shared_applicants,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM applicants a JOIN applicants b ON a.usr_id = b.usr_id AND a.vag_id < b.vag_id
GROUP BY a.vag_id, b.vag_id, a.size, b.size
HAVING 6 * count(*) >= a.size + b.size
