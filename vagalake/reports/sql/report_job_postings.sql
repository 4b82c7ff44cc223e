-- uses: extract_job_postings, report_days
WITH kept AS (
    SELECT * FROM extract_job_postings JOIN report_days ON cal_date = job_posting_date
), counted AS (
    SELECT organisation, cal_date,
           count(*) AS job_postings, count(DISTINCT [emp_id]) AS ids
    FROM kept GROUP BY ALL
    UNION ALL
    SELECT *, unnest((SELECT list(cal_date) FROM report_days ANTI JOIN kept USING (cal_date))), 0, 0
    FROM (SELECT DISTINCT organisation FROM kept)
)
SELECT organisation, year, month, day, job_postings, ids,
       job_postings / greatest(ids, 1) AS job_postings_per_ids, day_type
FROM counted JOIN report_days USING (cal_date)
