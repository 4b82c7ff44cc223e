-- Each subscriber's tier at the end of every report day, and of the day before the current months.
-- uses: report_days, plan_tier
WITH moments AS (
    SELECT cal_date + INTERVAL '23:59:59' AS moment FROM report_days UNION SELECT TIMESTAMP '2023-09-30 23:59:59'
)
SELECT usr_id, moment::DATE AS plan_date, coalesce(subscription, 'Não Consta') AS subscription
FROM moments
JOIN subscription_history s ON moment BETWEEN s.valid_from AND s.valid_to
LEFT JOIN plan_history p ON p.plan_id = s.plan_id AND moment BETWEEN p.valid_from AND p.valid_to
LEFT JOIN plan_tier USING (plan_key)
QUALIFY row_number() OVER (
    PARTITION BY usr_id, moment ORDER BY s.valid_from DESC, s.plan_id DESC NULLS LAST, plan_key DESC
) = 1
