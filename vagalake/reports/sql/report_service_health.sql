-- uses: extract_service_health, report_days
WITH days AS (
    SELECT * FROM report_days WHERE cal_date >= '2023-10-01'
), kept AS (
    SELECT * FROM extract_service_health JOIN days ON cal_date = log_date
), counted AS (
    SELECT channel, status_label, cal_date, sum(status_hit)::BIGINT AS status_hits FROM kept GROUP BY ALL
    UNION ALL
    SELECT *, unnest((SELECT list(cal_date) FROM days ANTI JOIN kept USING (cal_date))), 0
    FROM (SELECT DISTINCT channel, status_label FROM kept)
)
SELECT channel, status_label, year, month, day, status_hits, day_type FROM counted JOIN days USING (cal_date)
