-- Rounding is half to even, in whole numbers throughout.
-- uses: enrich_applies, enrich_apply_attempts, extract_job_postings
WITH ads AS (
    SELECT job_posting_date AS chart_date, organisation, count(*) AS stats
    FROM extract_job_postings WHERE year IN (2022, 2023) AND month = 12 GROUP BY ALL
), ad_days AS (
    SELECT unnest([make_date(y, 12, 1) + d::INT FOR d IN range(31)]) AS chart_date FROM (VALUES (2022), (2023)) AS years(y)
), segments(request, chart_date, category, stats) AS (
    SELECT 'tiers', make_date(year, month, 1), coalesce(subscription, 'Indefinido'), count(*)
    FROM enrich_applies WHERE year IN (2022, 2023) AND month >= 10 GROUP BY ALL
    UNION ALL
    SELECT 'attempts', make_date(year, month, 1), coalesce(report_channel, 'Indefinido'), count(*)
    FROM enrich_apply_attempts WHERE apply_attempt_date BETWEEN '2022-01-01' AND '2024-02-29' GROUP BY ALL
    UNION ALL
    SELECT 'ads', * FROM ads
    UNION ALL
    SELECT 'ads', unnest((SELECT list(chart_date) FROM ad_days ANTI JOIN ads USING (chart_date))), organisation, 0
    FROM (SELECT DISTINCT organisation FROM ads)
), requests(request, current_from, decimals, least_tenths) AS (
    VALUES ('tiers', DATE '2023-10-01', 2, 1), ('attempts', DATE '2023-01-01', 1, 0), ('ads', DATE '2023-12-01', 0, 2)
), totalled AS (
    SELECT *, (sum(stats) OVER (PARTITION BY request, chart_date))::BIGINT AS total,
           (10 ** least(decimals, 1))::BIGINT AS steps, (10 ** decimals)::BIGINT AS share_steps,
           [least((length(n::VARCHAR) - 1) // 3, 4) FOR n IN [stats, total]] AS powers
    FROM segments JOIN requests USING (request)
), rounded AS (
    SELECT *, total > 0 AND stats * 10 >= total * least_tenths AS legible,
           [q[1] // q[2] + (2 * (q[1] % q[2]) + q[1] // q[2] % 2 > q[2])::INT FOR q IN [
               [stats * steps, (1000 ** powers[1])::BIGINT],
               [total * steps, (1000 ** powers[2])::BIGINT],
               [stats * share_steps * 100, nullif(total, 0)]]] AS units,
           [(u // steps) || CASE steps WHEN 10 THEN '.' || (u % 10) ELSE '' END FOR u IN units] AS printed
    FROM totalled
)
SELECT request, chart_date, if(chart_date >= current_from, 'Atual', 'YoY') AS period, category, stats,
       stats / nullif(total, 0) AS share, total,
       if(legible, regexp_replace((units[3] / share_steps)::VARCHAR, '\.0$', '') || '%', NULL) AS share_label,
       if(legible, printed[1] || ['', 'K', 'M', 'G', 'T'][powers[1] + 1], NULL) AS stats_label,
       printed[2] || ['', 'K', 'M', 'G', 'T'][powers[2] + 1] AS total_label
FROM rounded
