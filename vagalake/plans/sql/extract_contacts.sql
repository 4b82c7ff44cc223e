SELECT contact_id, usr_id, vag_id, emp_id, recruiter_id, contact_type_key, cur_id, cal_date AS contact_date,
       year(cal_date)::INT AS year, month(cal_date)::INT AS month, day(cal_date)::INT AS day
FROM contacts_src JOIN dim_date USING (date_key)
WHERE cal_date IS NOT NULL
