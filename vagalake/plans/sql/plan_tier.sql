SELECT plan_key, user_plan, user_plan_price,
       CASE WHEN user_plan IS NULL OR contains(lower(user_plan), 'none') THEN 'Não Consta'
            WHEN contains(lower(user_plan), 'limitad') THEN 'Gratuito'
            WHEN user_plan_price IS NULL OR isnan(user_plan_price) OR user_plan_price < 0 THEN 'Não Consta'
            WHEN user_plan_price = 0 THEN 'Gratuito (antigo)'
            WHEN contains(lower(user_plan), 'basic') THEN 'Pro Básico'
            WHEN contains(lower(user_plan), 'pro+') THEN 'Pro+'
            WHEN contains(lower(user_plan), 'upgrade') THEN 'Pro'
            ELSE 'Pagantes (antigo)' END AS subscription,
       CASE WHEN subscription LIKE 'Gratuito%' THEN 0 WHEN subscription <> 'Não Consta' THEN 1 END AS fl_paid_user
FROM plan_history
