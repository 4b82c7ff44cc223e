-- uses: extract_job_searches, keyword_forms, keyword_days
SELECT keywords_stem, period, count(*) AS searches, count(DISTINCT [usr_id]) AS ids,
       count(*) / ids AS searches_per_ids
FROM extract_job_searches LEFT JOIN keyword_forms USING (keywords) JOIN keyword_days ON cal_date = search_date
WHERE is_pja = 0 AND make_date(year, month, day) IN (SELECT cal_date FROM keyword_days)
GROUP BY keywords_stem, period
