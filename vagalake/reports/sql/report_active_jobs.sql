-- uses: extract_active_jobs, report_days
SELECT organisation, year, month, count(*) AS active_jobs, count(DISTINCT vag_id) AS ids,
       active_jobs / ids AS active_jobs_per_ids
FROM extract_active_jobs
WHERE job_active_date IN (SELECT cal_date FROM report_days)
GROUP BY organisation, year, month
