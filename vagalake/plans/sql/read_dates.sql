-- uses: extract_job_searches, keyword_days
WITH stored AS (
    SELECT make_date(year, month, day) AS partition_date, search_date, search_datetime, usr_id, keywords
    FROM extract_job_searches
)
SELECT 'one_day' AS request, * FROM stored WHERE partition_date = '2024-03-04'
UNION ALL
SELECT 'many_days', * FROM stored
WHERE partition_date IN (SELECT cal_date FROM keyword_days) AND search_date IN (SELECT cal_date FROM keyword_days)
