-- uses: extract_job_searches, keywords_normalize
WITH neighbours AS (
    SELECT usr_id, lag(keywords_norm) OVER in_order AS from_query, keywords_norm AS to_query,
           search_datetime - lag(search_datetime) OVER in_order AS pause
    FROM extract_job_searches JOIN keywords_normalize USING (keywords)
    WHERE usr_id IS NOT NULL AND search_datetime IS NOT NULL AND keywords_norm <> ''
    WINDOW in_order AS (PARTITION BY usr_id ORDER BY search_datetime, keywords_norm)
)
SELECT from_query, to_query, count(*) AS steps, count(DISTINCT usr_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_query) AS share
FROM neighbours
WHERE from_query <> to_query AND pause <= INTERVAL 30 MINUTE
GROUP BY from_query, to_query
