-- The tier of each name and price that a plan has had.
-- uses: plan_tier
SELECT DISTINCT user_plan AS name, if(isnan(user_plan_price), NULL, user_plan_price) AS price, subscription
FROM plan_tier
