-- uses: enrich_applies, report_days
WITH kept AS (
    SELECT *, CASE WHEN score >= 0.75 THEN 'Apply Altamente Qualificado'
                   WHEN score >= 0.65 THEN 'Apply Minimamente Qualificado'
                   WHEN score IS NOT NULL THEN 'Apply Não-Qualificado' END AS apply_quali
    FROM enrich_applies JOIN report_days ON cal_date = apply_date
), counted AS (
    SELECT report_channel, apply_device_channel, subscription, apply_quali, cal_date,
           count(*) AS applies, count(DISTINCT [usr_id]) AS ids
    FROM kept GROUP BY ALL
    UNION ALL
    SELECT *, unnest((SELECT list(cal_date) FROM report_days ANTI JOIN kept USING (cal_date))), 0, 0
    FROM (SELECT DISTINCT report_channel, apply_device_channel, subscription, apply_quali FROM kept)
)
SELECT report_channel, apply_device_channel, subscription, apply_quali, year, month, day, applies, ids,
       applies / greatest(ids, 1) AS applies_per_ids, day_type
FROM counted JOIN report_days USING (cal_date)
