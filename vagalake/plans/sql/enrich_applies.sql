-- uses: extract_applies, apply_channel_dim, named_tiers
SELECT a.*, report_channel,
       [device.apply_device_channel FOR device IN devices IF device.device_id = a.device_id][1]
           AS apply_device_channel,
       coalesce(subscription, 'Não Consta') AS subscription
FROM extract_applies a
LEFT JOIN apply_channel_dim USING (origin_id)
LEFT JOIN dim_origin USING (origin_id)
LEFT JOIN named_tiers ON name = user_plan AND price IS NOT DISTINCT FROM user_plan_price
