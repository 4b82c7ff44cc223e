-- uses: extract_job_searches
WITH marked AS (
    SELECT usr_id, search_datetime, keywords,
           search_datetime - lag(search_datetime) OVER (PARTITION BY usr_id ORDER BY search_datetime)
               > INTERVAL 30 MINUTE AS starts
    FROM extract_job_searches
    WHERE usr_id IS NOT NULL AND search_datetime IS NOT NULL
), sessions AS (
    SELECT usr_id, min(search_datetime) AS session_start, max(search_datetime) AS session_end,
           count(*) AS searches, count(DISTINCT keywords) AS queries
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY usr_id ORDER BY search_datetime) AS number FROM marked)
    GROUP BY usr_id, number
)
SELECT *, (SELECT count(DISTINCT apply_id) FROM applies_src a
           WHERE a.usr_id = s.usr_id
             AND apply_datetime BETWEEN session_start AND session_end + INTERVAL 30 MINUTE) AS applies
FROM sessions s
