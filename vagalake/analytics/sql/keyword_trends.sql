-- uses: report_job_keywords
WITH stems AS (
    SELECT keywords_stem, sum(if(period = '3 Months', searches, 0))::BIGINT AS searches_now,
           sum(if(period = 'YoY', searches, 0))::BIGINT AS searches_before
    FROM report_job_keywords WHERE keywords_stem <> '' GROUP BY keywords_stem
)
SELECT *, if(searches_now > 0, rank() OVER (ORDER BY searches_now DESC), NULL) AS place_now,
       if(searches_before > 0, rank() OVER (ORDER BY searches_before DESC), NULL) AS place_before,
       (searches_now - searches_before) / nullif(searches_before, 0) AS growth,
       CASE WHEN searches_before = 0 THEN 'new' WHEN searches_now = 0 THEN 'gone'
            WHEN growth > 0 THEN 'up' WHEN growth < 0 THEN 'down' ELSE 'flat' END AS trend
FROM stems
