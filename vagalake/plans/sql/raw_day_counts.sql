-- The rows of each raw dataset per day, if every day is loaded.
-- uses: extract_applies, extract_apply_attempts, extract_contacts, extract_job_postings, extract_active_jobs
-- uses: extract_job_searches, extract_cv_searches, extract_service_health
SELECT dataset, make_date(year, month, day) AS partition_date, count(*) AS row_count
FROM (
    SELECT 'applies' AS dataset, year, month, day FROM extract_applies
    UNION ALL SELECT 'apply-attempts', year, month, day FROM extract_apply_attempts
    UNION ALL SELECT 'contacts', year, month, day FROM extract_contacts
    UNION ALL SELECT 'job-postings', year, month, day FROM extract_job_postings
    UNION ALL SELECT 'active-jobs', year, month, day FROM extract_active_jobs
    UNION ALL SELECT 'job-organic-logged-searches', year, month, day FROM extract_job_searches
    UNION ALL SELECT 'cv-organic-logged-searches', year, month, day FROM extract_cv_searches
    UNION ALL SELECT 'logs-health-check', year, month, day FROM extract_service_health
)
GROUP BY ALL
