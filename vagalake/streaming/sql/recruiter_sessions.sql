-- uses: extract_cv_searches
WITH marked AS (
    SELECT recruiter_id, search_datetime, num_cvs,
           search_datetime - lag(search_datetime) OVER (PARTITION BY recruiter_id ORDER BY search_datetime)
               > INTERVAL 30 MINUTE AS starts
    FROM extract_cv_searches
    WHERE recruiter_id IS NOT NULL AND search_datetime IS NOT NULL
)
SELECT recruiter_id, min(search_datetime) AS session_start, max(search_datetime) AS session_end,
       count(*) AS searches, count(*) FILTER (num_cvs = 0) AS empty_searches
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY recruiter_id ORDER BY search_datetime) AS number
      FROM marked)
GROUP BY recruiter_id, number
