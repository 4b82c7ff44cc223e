-- uses: extract_standout, report_days
SELECT origin, label, year, month, count(*) AS standouts, count(DISTINCT [user_id]) AS ids,
       standouts / ids AS standouts_per_ids
FROM extract_standout
WHERE standout_date IN (SELECT cal_date FROM report_days) AND daystamp::DATE IN (SELECT cal_date FROM report_days)
GROUP BY origin, label, year, month
