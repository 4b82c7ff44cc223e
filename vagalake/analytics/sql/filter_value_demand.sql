-- uses: extract_job_searches, extract_cv_searches
WITH searches AS (
    SELECT 'jobs' AS side, usr_id AS searcher, filters, NULL AS num_cvs FROM extract_job_searches WHERE is_pja = 0
    UNION ALL
    SELECT 'cvs', emp_id, filters, num_cvs FROM extract_cv_searches
), entries AS (
    SELECT *, filters -> filter_key AS chosen FROM (SELECT *, unnest(json_keys(filters)) AS filter_key FROM searches)
), choices AS (
    SELECT *,
           unnest(list_distinct(if(json_type(chosen) = 'ARRAY', chosen ->> '$[*]', [chosen ->> '$']))) AS filter_value
    FROM entries
)
SELECT side, filter_key, filter_value, count(*) AS searches, count(DISTINCT searcher) AS searchers,
       count(*) FILTER (num_cvs = 0) AS empty_searches
FROM choices
GROUP BY ALL
