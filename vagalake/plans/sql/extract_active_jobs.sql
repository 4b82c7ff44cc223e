SELECT DISTINCT vag_id, organisation, entry_date_key, activation_date_key,
       listed.cal_date AS job_active_date, entered.cal_date AS entry_date, activated.cal_date AS activation_date,
       year(job_active_date)::INT AS year, month(job_active_date)::INT AS month, day(job_active_date)::INT AS day
FROM active_jobs_src
JOIN dim_date listed ON listed.date_key = snapshot_date_key
LEFT JOIN dim_date entered ON entered.date_key = entry_date_key
LEFT JOIN dim_date activated ON activated.date_key = activation_date_key
LEFT JOIN dim_attendant USING (attendant_key)
WHERE listed.cal_date IS NOT NULL
