-- uses: enrich_job_searches, report_days
WITH kept AS (
    SELECT * FROM enrich_job_searches s JOIN report_days ON cal_date = make_date(s.year, s.month, s.day)
    WHERE is_pja = 0 AND search_date IN (SELECT cal_date FROM report_days)
), counted AS (
    SELECT keywords_norm, keywords_stem, query_classification,
           query_classification_tags, subscription, fl_paid_user, cal_date,
           count(*) AS searches, count(DISTINCT [usr_id]) AS ids
    FROM kept GROUP BY ALL
    UNION ALL
    SELECT *, unnest((SELECT list(cal_date) FROM report_days ANTI JOIN kept USING (cal_date))), 0, 0
    FROM (SELECT DISTINCT keywords_norm, keywords_stem, query_classification,
           query_classification_tags, subscription, fl_paid_user FROM kept)
)
SELECT keywords_norm, keywords_stem, query_classification,
       query_classification_tags, subscription, fl_paid_user, year, month, day, searches, ids,
       searches / greatest(ids, 1) AS searches_per_ids, day_type
FROM counted JOIN report_days USING (cal_date)
