WITH periods AS (
    SELECT *, max(valid_to) FILTER (valid_from < valid_to) OVER (
               PARTITION BY usr_id ORDER BY valid_from, valid_to, plan_id NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reach
    FROM (SELECT *, count(*) AS copies FROM subscription_history GROUP BY ALL)
)
SELECT date_trunc('month', valid_from)::DATE AS month_start,
       CASE WHEN valid_to IS NULL THEN 'endless'
            WHEN valid_to < valid_from THEN 'reversed'
            WHEN valid_to = valid_from THEN 'empty'
            WHEN valid_from < reach THEN 'overlap'
            WHEN valid_from > reach THEN 'gap'
            ELSE 'ok' END AS finding,
       count(*) AS periods, count(DISTINCT usr_id) AS users, sum(copies - 1)::BIGINT AS repeated_rows
FROM periods
GROUP BY ALL
