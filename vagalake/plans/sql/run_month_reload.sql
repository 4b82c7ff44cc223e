-- uses: raw_day_counts
WITH reloaded AS (SELECT * FROM raw_day_counts WHERE partition_date BETWEEN '2023-09-25' AND '2023-10-31')
SELECT 'raw' AS layer, * FROM reloaded WHERE dataset <> 'logs-health-check'
UNION ALL
SELECT 'enriched', * FROM reloaded WHERE dataset NOT IN ('logs-health-check', 'job-postings', 'active-jobs')
