SELECT DISTINCT attempt_id, apply_attempt_datetime, usr_id, vag_id, origin_id, user_plan,
       if(isnan(user_plan_price), NULL, user_plan_price) AS user_plan_price,
       device_id, if(isnan(score), NULL, score) AS apply_score,
       apply_attempt_datetime::DATE AS apply_attempt_date, year(apply_attempt_date)::INT AS year,
       month(apply_attempt_date)::INT AS month, day(apply_attempt_date)::INT AS day
FROM attempts_src LEFT JOIN plan_history USING (plan_key)
WHERE apply_attempt_datetime IS NOT NULL
