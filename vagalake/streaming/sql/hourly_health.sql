-- uses: probe_hits
SELECT date_trunc('hour', local_time) AS hour_start, channel, count(*) AS hits,
       count(*) FILTER (status_label = 'Client Error') AS client_errors,
       count(*) FILTER (status_label = 'Server Error') AS server_errors
FROM probe_hits
WHERE local_time IS NOT NULL AND status_label IS NOT NULL
GROUP BY ALL
