-- uses: enrich_applies, report_days
WITH monthly AS (
    SELECT coalesce(report_channel, 'Indefinido') AS channel, make_date(year, month, 1) AS counted_month, count(*) AS n
    FROM enrich_applies GROUP BY ALL
), months AS (
    SELECT make_date(year, month, 1) AS month_start, (count(*) FILTER (day_type = 'Dia Útil'))::INT AS working_days
    FROM report_days WHERE cal_date >= '2023-10-01' GROUP BY ALL
)
SELECT channel, month_start,
       sum(if(counted_month = month_start, n, 0))::BIGINT AS applies,
       sum(if(counted_month = month_start - INTERVAL 1 MONTH, n, 0))::BIGINT AS previous_month,
       sum(if(counted_month = month_start - INTERVAL 1 YEAR, n, 0))::BIGINT AS previous_year,
       (applies - previous_month) / nullif(previous_month, 0) AS mom_growth,
       (applies - previous_year) / nullif(previous_year, 0) AS yoy_growth,
       working_days, applies / nullif(working_days, 0) AS per_working_day
FROM (SELECT *, unnest((SELECT list(month_start) FROM months)) AS month_start FROM monthly)
JOIN months USING (month_start)
GROUP BY channel, month_start, working_days
