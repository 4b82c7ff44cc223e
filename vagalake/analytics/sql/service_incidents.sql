-- uses: extract_service_health
WITH daily AS (
    SELECT channel, log_date, sum(status_hit)::BIGINT AS hits,
           sum(if(status_label = 'Server Error', status_hit, 0))::BIGINT AS errors
    FROM extract_service_health GROUP BY ALL
)
SELECT d.channel, d.log_date, d.hits, d.errors, d.errors / d.hits AS error_rate,
       sum(b.errors) / sum(b.hits) AS baseline_rate,
       coalesce(d.errors >= 5 AND d.errors * sum(b.hits) > 3 * sum(b.errors) * d.hits, false) AS incident
FROM daily d LEFT JOIN daily b ON b.channel = d.channel AND b.log_date BETWEEN d.log_date - 28 AND d.log_date - 1
GROUP BY d.channel, d.log_date, d.hits, d.errors
