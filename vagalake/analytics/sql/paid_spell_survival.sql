-- uses: plan_tier
WITH covered AS (
    SELECT *, unnest(generate_series(valid_from::DATE, least(valid_to::DATE, DATE '2024-03-31'), INTERVAL 1 DAY))
              + INTERVAL '23:59:59' AS moment
    FROM subscription_history WHERE valid_to IS NOT NULL
), tiers AS (
    SELECT usr_id, moment::DATE AS day, subscription, fl_paid_user
    FROM covered s
    LEFT JOIN plan_history p ON p.plan_id = s.plan_id AND moment BETWEEN p.valid_from AND p.valid_to
    LEFT JOIN plan_tier USING (plan_key)
    WHERE moment BETWEEN s.valid_from AND s.valid_to
    QUALIFY row_number() OVER (
        PARTITION BY usr_id, moment ORDER BY s.valid_from DESC, s.plan_id DESC NULLS LAST, plan_key DESC
    ) = 1
), spells AS (
    SELECT arg_min(subscription, day) AS first_tier, count(*)::INTEGER AS spell_days, max(day) = '2024-03-31' AS runs
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY usr_id ORDER BY day))::INTEGER AS spell
        FROM tiers WHERE fl_paid_user = 1
    )
    GROUP BY usr_id, spell
), lengths AS (
    SELECT first_tier, spell_days,
           (sum(count(*)) OVER (PARTITION BY first_tier ORDER BY spell_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (NOT runs) AS ended, count(*) FILTER (runs) AS running
    FROM spells GROUP BY first_tier, spell_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY first_tier ORDER BY spell_days) AS survival FROM lengths
