-- uses: extract_cv_searches
WITH shown AS (
    SELECT emp_id, search_datetime, unnest(usr_ids) AS candidate, unnest(usr_standout_level_ids) AS standout_level,
           generate_subscripts(usr_ids, 1) AS place
    FROM extract_cv_searches
    WHERE emp_id IS NOT NULL AND search_datetime IS NOT NULL
)
SELECT date_trunc('month', search_datetime)::DATE AS month_start, standout_level, count(*) AS impressions,
       count(DISTINCT candidate) AS candidates, avg(place) AS mean_place, count(*) FILTER (reached) AS contacted,
       contacted / impressions AS contact_rate
FROM (SELECT *, EXISTS (FROM contacts_src c
                        WHERE c.emp_id = s.emp_id AND usr_id::VARCHAR = candidate
                          AND contact_ts BETWEEN search_datetime AND search_datetime + INTERVAL 7 DAY) AS reached
      FROM shown s WHERE candidate IS NOT NULL)
GROUP BY month_start, standout_level
