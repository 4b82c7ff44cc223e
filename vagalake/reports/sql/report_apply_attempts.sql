-- uses: enrich_apply_attempts, report_days
WITH kept AS (
    SELECT * FROM enrich_apply_attempts JOIN report_days ON cal_date = apply_attempt_date
    WHERE report_channel IN ('Busca de Vagas', 'Sugestão de Vagas', 'Auto-Apply')
), counted AS (
    SELECT report_channel, subscription, cal_date,
           count(*) AS apply_attempts, count(DISTINCT [usr_id]) AS ids
    FROM kept GROUP BY ALL
    UNION ALL
    SELECT *, unnest((SELECT list(cal_date) FROM report_days ANTI JOIN kept USING (cal_date))), 0, 0
    FROM (SELECT DISTINCT report_channel, subscription FROM kept)
)
SELECT report_channel, subscription, year, month, day, apply_attempts, ids,
       apply_attempts / greatest(ids, 1) AS apply_attempts_per_ids, day_type
FROM counted JOIN report_days USING (cal_date)
