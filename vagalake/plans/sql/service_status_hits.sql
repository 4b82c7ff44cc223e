-- uses: probe_hits
SELECT log_date, engine, origin, status, count(*) AS hits FROM probe_hits GROUP BY ALL
