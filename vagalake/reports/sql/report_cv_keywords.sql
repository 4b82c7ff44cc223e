-- uses: extract_cv_searches, keyword_forms, keyword_days
SELECT keywords_stem, period, count(*) AS searches, count(DISTINCT [emp_id]) AS ids,
       count(*) / ids AS searches_per_ids
FROM extract_cv_searches LEFT JOIN keyword_forms USING (keywords) JOIN keyword_days ON cal_date = search_date
WHERE make_date(year, month, day) IN (SELECT cal_date FROM keyword_days)
GROUP BY keywords_stem, period
