-- uses: extract_job_searches, extract_cv_searches, keywords_normalize
SELECT keywords_norm, count(is_pja) AS job_searches, count(DISTINCT usr_id) AS candidates,
       count(has_filters) AS cv_searches, count(DISTINCT emp_id) AS employers,
       count(*) FILTER (num_cvs = 0) AS empty_cv_searches, candidates / nullif(employers, 0) AS candidates_per_employer
FROM (SELECT * FROM extract_job_searches WHERE is_pja = 0 UNION ALL BY NAME SELECT * FROM extract_cv_searches)
JOIN keywords_normalize USING (keywords)
WHERE keywords_norm <> ''
GROUP BY keywords_norm
