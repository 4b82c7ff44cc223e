-- uses: extract_job_searches, plan_tier
WITH searched AS (
    SELECT DISTINCT usr_id, make_timestamp(year, month, day, 23, 59, 59) AS moment FROM extract_job_searches
)
SELECT u.usr_id, moment::DATE AS plan_date, s.plan_id, s.valid_from, p.plan_key, lower(p.user_plan) AS user_plan,
       p.user_plan_price, coalesce(subscription, 'Não Consta') AS subscription
FROM searched u
JOIN subscription_history s ON s.usr_id = u.usr_id AND moment BETWEEN s.valid_from AND s.valid_to
LEFT JOIN plan_history p ON p.plan_id = s.plan_id AND moment BETWEEN p.valid_from AND p.valid_to
LEFT JOIN plan_tier t ON t.plan_key = p.plan_key
