-- uses: extract_active_jobs
WITH per_ad AS (
    SELECT month_start, organisation, j.vag_id, count(DISTINCT apply_id) AS received
    FROM (SELECT DISTINCT make_date(year, month, 1) AS month_start, organisation, vag_id FROM extract_active_jobs) j
    LEFT JOIN applies_src a ON a.vag_id = j.vag_id AND date_trunc('month', apply_datetime) = month_start
    GROUP BY ALL
)
SELECT month_start, organisation, count(*) AS live_jobs, sum(received)::BIGINT AS applies,
       count(*) FILTER (received = 0) AS jobs_without_applies, median(received) AS median_applies,
       max(received) AS max_applies
FROM per_ad
GROUP BY ALL
