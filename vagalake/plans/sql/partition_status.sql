-- uses: raw_day_counts
WITH requested AS (
    SELECT unnest(['applies', 'contacts', 'logs-health-check', 'standout']) AS dataset, day::DATE AS partition_date
    FROM generate_series(DATE '2021-04-01', DATE '2024-03-31', INTERVAL 1 DAY) AS days(day)
)
SELECT dataset, partition_date, row_count IS NOT NULL AS present,
       (count(*) FILTER (row_count IS NULL) OVER (PARTITION BY dataset))::INT AS missing_days
FROM requested LEFT JOIN raw_day_counts USING (dataset, partition_date)
