SELECT DISTINCT vag_id, emp_id, activated_at::DATE AS job_posting_date, organisation,
       year(activated_at)::INT AS year, month(activated_at)::INT AS month, day(activated_at)::INT AS day
FROM postings_src JOIN dim_attendant USING (attendant_key)
WHERE activated_at IS NOT NULL AND organisation IN ('Espontânea', 'Interno', 'API', 'Agregador', 'Convertida')
