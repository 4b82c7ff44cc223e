-- uses: run_monthly_refresh
WITH lapsed AS (
    SELECT usr_id FROM applies_src GROUP BY usr_id HAVING max(apply_datetime) < '2023-01-01'
), mentions AS (
    SELECT dataset, make_date(year, month, day) AS partition_date,
           count(*) FILTER (dataset NOT LIKE 'cv-%') AS lost_rows, count(*) FILTER (dataset LIKE 'cv-%') AS entries
    FROM (
        SELECT 'applies' AS dataset, usr_id::VARCHAR AS candidate, year, month, day FROM extract_applies
        UNION ALL SELECT 'contacts', usr_id::VARCHAR, year, month, day FROM extract_contacts
        UNION ALL SELECT 'contacts-applies', usr_id::VARCHAR, year, month, day FROM merge_contacts_applies
        UNION ALL SELECT 'job-organic-logged-searches', usr_id::VARCHAR, year, month, day FROM extract_job_searches
        UNION ALL SELECT 'cv-organic-logged-searches', unnest(usr_ids), year, month, day FROM extract_cv_searches
    )
    WHERE candidate IN (SELECT usr_id::VARCHAR FROM lapsed)
    GROUP BY ALL
)
SELECT layer, dataset, partition_date, row_count AS rows_before, row_count - coalesce(lost_rows, 0) AS rows_after,
       coalesce(entries, 0) AS blanked_entries, entries IS NOT NULL AS changed
FROM run_monthly_refresh LEFT JOIN mentions USING (dataset, partition_date)
