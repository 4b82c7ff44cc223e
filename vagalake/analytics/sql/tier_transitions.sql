-- uses: subscriber_tiers
WITH at_month_end AS (SELECT * FROM subscriber_tiers WHERE plan_date = last_day(plan_date))
SELECT month_end, from_tier, to_tier, count(DISTINCT usr_id) AS users
FROM (SELECT usr_id, last_day(plan_date + 1) AS month_end, subscription AS from_tier FROM at_month_end)
FULL JOIN (SELECT usr_id, plan_date AS month_end, subscription AS to_tier FROM at_month_end) USING (usr_id, month_end)
WHERE month_end BETWEEN '2023-10-31' AND '2024-03-31'
GROUP BY ALL
