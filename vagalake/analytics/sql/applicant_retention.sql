-- uses: enrich_applies
WITH cohorts AS (
    SELECT usr_id, make_date(year, month, 1) AS cohort_month, coalesce(report_channel, 'Indefinido') AS first_channel
    FROM enrich_applies
    WHERE usr_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY usr_id ORDER BY apply_datetime, apply_id, first_channel) = 1
)
SELECT cohort_month, first_channel, date_diff('month', cohort_month, apply_date)::INT AS months_since,
       count(DISTINCT usr_id) AS users, cohort_size, users / cohort_size AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_month, first_channel) AS cohort_size FROM cohorts)
JOIN enrich_applies USING (usr_id)
GROUP BY cohort_month, first_channel, months_since, cohort_size
