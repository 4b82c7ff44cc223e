-- uses: extract_apply_attempts, apply_channel_dim, named_tiers
SELECT a.*, report_channel, coalesce(subscription, 'Não Consta') AS subscription
FROM extract_apply_attempts a
LEFT JOIN apply_channel_dim USING (origin_id)
LEFT JOIN named_tiers ON name = user_plan AND price IS NOT DISTINCT FROM user_plan_price
