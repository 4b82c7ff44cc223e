WITH RECURSIVE pairs AS (
    SELECT DISTINCT usr_id, vag_id FROM applies_src WHERE usr_id IS NOT NULL AND vag_id IS NOT NULL
), edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY is_job, node) AS degree
    FROM (SELECT true AS is_job, vag_id AS node, usr_id AS neighbour FROM pairs
          UNION ALL SELECT false, usr_id, vag_id FROM pairs)
), ranks(step, is_job, node, value) AS (
    SELECT DISTINCT 0, is_job, node, 1::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, NOT is_job, neighbour, 0.15 + 0.85 * sum(value / degree)
    FROM ranks JOIN edges USING (is_job, node)
    WHERE step < 10
    GROUP BY ALL
)
SELECT DISTINCT node AS vag_id, degree AS applicants, value AS interest
FROM ranks JOIN edges USING (is_job, node)
WHERE step = 10 AND is_job
