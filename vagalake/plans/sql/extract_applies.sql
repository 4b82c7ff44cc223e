SELECT DISTINCT apply_id, apply_datetime, usr_id, vag_id, origin_id, user_plan,
       if(isnan(user_plan_price), NULL, user_plan_price) AS user_plan_price,
       device_id, if(isnan(score), NULL, score) AS score,
       apply_datetime::DATE AS apply_date,
       year(apply_date)::INT AS year, month(apply_date)::INT AS month, day(apply_date)::INT AS day
FROM applies_src LEFT JOIN plan_history USING (plan_key)
WHERE apply_datetime IS NOT NULL
