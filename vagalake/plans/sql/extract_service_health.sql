-- uses: probe_hits
SELECT log_date, channel, status_label, count(*) AS status_hit,
       year(log_date)::INT AS year, month(log_date)::INT AS month, day(log_date)::INT AS day
FROM probe_hits
WHERE status_label IS NOT NULL
GROUP BY ALL
