-- uses: extract_job_searches, extract_cv_searches
SELECT source, delay_days, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY source ORDER BY delay_days) / sum(count(*)) OVER (PARTITION BY source)
           AS arrived_share
FROM (
    SELECT 'applies' AS source, (loaded_at::DATE - apply_datetime::DATE)::INT AS delay_days FROM applies_src
    UNION ALL SELECT 'job searches', (make_date(year, month, day) - search_date)::INT FROM extract_job_searches
    UNION ALL SELECT 'cv searches', (make_date(year, month, day) - search_date)::INT FROM extract_cv_searches
)
WHERE delay_days IS NOT NULL
GROUP BY source, delay_days
