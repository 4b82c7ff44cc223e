-- uses: subscriber_tiers
SELECT plan_date, subscription, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY plan_date) AS share
FROM subscriber_tiers
WHERE plan_date <> '2023-09-30'
GROUP BY plan_date, subscription
