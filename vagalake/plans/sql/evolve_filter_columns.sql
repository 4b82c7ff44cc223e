-- uses: extract_job_searches, extract_cv_searches, discover_filter_keys
WITH searches AS (
    SELECT 'jobs' AS side, make_date(year, month, day) AS partition_date, search_datetime, usr_id AS searcher_id, filters
    FROM extract_job_searches
    UNION ALL
    SELECT 'cvs', make_date(year, month, day), search_datetime, emp_id, filters FROM extract_cv_searches
), added AS (
    SELECT side, list({'filter_key': filter_key, 'added_in': if(first_day < '2023-07-01', 1, 2)}) AS added_keys
    FROM discover_filter_keys WHERE NOT declared GROUP BY side
), carried AS (
    SELECT *, [each FOR each IN added_keys IF (filters ->> each.filter_key) IS NOT NULL] AS own_keys
    FROM searches LEFT JOIN added USING (side)
)
SELECT side, partition_date, search_datetime, searcher_id, own.filter_key, filters ->> own.filter_key AS filter_value,
       own.added_in
FROM (SELECT *, unnest(if(len(own_keys) > 0, own_keys, [NULL])) AS own FROM carried)
