-- uses: extract_job_searches
SELECT month_start, usr_id, count(*) AS searches, count(DISTINCT search_date)::INT AS active_days,
       count(DISTINCT hour(search_datetime))::INT AS clock_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
FROM (SELECT *, date_trunc('month', search_date)::DATE AS month_start FROM extract_job_searches)
GROUP BY month_start, usr_id
QUALIFY usr_id IS NOT NULL AND active_days >= 14 AND clock_hours >= 16
