-- uses: plan_tier
WITH last_contacts AS (
    SELECT usr_id, contact_ts::DATE AS contact_date, max(contact_ts) AS moment
    FROM contacts_src
    WHERE usr_id IS NOT NULL AND contact_ts IS NOT NULL
    GROUP BY ALL
), held AS (
    SELECT c.usr_id, contact_date, max(plan_id) AS plan_id
    FROM last_contacts c
    LEFT JOIN subscription_history s ON s.usr_id = c.usr_id AND valid_from <= moment AND moment < valid_to
    GROUP BY ALL
)
SELECT usr_id, contact_date, coalesce(lower(user_plan), 'none') AS user_plan, user_plan_price,
       coalesce(subscription, 'Não Consta') AS subscription
FROM held
LEFT JOIN (SELECT plan_id, max(plan_key) AS plan_key FROM plan_history GROUP BY plan_id) USING (plan_id)
LEFT JOIN plan_tier USING (plan_key)
