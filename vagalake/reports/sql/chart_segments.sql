-- The segments of every chart, with shares and labels. Rounding is half to even, in whole numbers throughout.
-- uses: section_days, report_months
WITH segments(chart, channel, year, month_num, day, category, stats) AS (
    SELECT section || ' by ' || breakdown, channel, year, month_num, NULL, coalesce(segment, 'Indefinido'),
           sum(stats)::BIGINT
    FROM section_days
    UNPIVOT INCLUDE NULLS (segment FOR breakdown IN (apply_device_channel, subscription, apply_quali, status_label))
    WHERE CASE section WHEN 'applies' THEN breakdown <> 'status_label'
                       WHEN 'logs' THEN breakdown = 'status_label'
                       ELSE breakdown = 'subscription' END
    GROUP BY ALL
    UNION ALL
    SELECT 'daily share', channel, year, month_num, day, coalesce(apply_device_channel, 'Indefinido'),
           sum(stats)::BIGINT
    FROM section_days WHERE section = 'applies' GROUP BY ALL
    UNION ALL
    SELECT 'monthly volume', channel, year, month_num, NULL, subscription, sum(stats)::BIGINT
    FROM section_days WHERE section = 'contacts-applies' GROUP BY ALL
    UNION ALL
    SELECT 'daily volume', channel, year, month_num, day, status_label, sum(stats)::BIGINT
    FROM section_days WHERE section = 'logs' GROUP BY ALL
    UNION ALL
    SELECT 'monthly total', channel, year, month_num, NULL, section, sum(stats)::BIGINT FROM section_days GROUP BY ALL
    UNION ALL
    SELECT 'channel share', NULL, NULL, NULL, NULL, coalesce(report_channel, 'Indefinido'), sum(applies)::BIGINT
    FROM report_applies GROUP BY ALL
), totalled AS (
    SELECT *, (sum(stats) OVER (PARTITION BY chart, channel, year, month_num, day))::BIGINT AS total,
           CASE chart WHEN 'monthly volume' THEN 1 ELSE 10 END AS steps,
           [least((length(n::VARCHAR) - 1) // 3, 4) FOR n IN [stats, total]] AS powers
    FROM segments
), rounded AS (
    SELECT *,
           [q[1] // q[2] + (2 * (q[1] % q[2]) + q[1] // q[2] % 2 > q[2])::INT FOR q IN [
               [stats * steps, (1000 ** powers[1])::BIGINT],
               [total * steps, (1000 ** powers[2])::BIGINT],
               [stats * steps * 100, nullif(total, 0)]]] AS units,
           [(u // steps) || CASE steps WHEN 10 THEN '.' || (u % 10) ELSE '' END FOR u IN units] AS printed
    FROM totalled
)
SELECT chart, channel, year, month_num, month, month_year, period, day, category, stats,
       stats / nullif(total, 0) AS share, total,
       regexp_replace(printed[3], '\.0$', '') || '%' AS share_label,
       printed[1] || ['', 'K', 'M', 'G', 'T'][powers[1] + 1] AS stats_label,
       printed[2] || ['', 'K', 'M', 'G', 'T'][powers[2] + 1] AS total_label,
       total > 0 AND stats * 100 >= total * 3 AS legible
FROM rounded LEFT JOIN report_months USING (year, month_num)
