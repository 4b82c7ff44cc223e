-- uses: enrich_applies, enrich_contacts, enrich_job_searches, enrich_cv_searches
WITH checks(dataset, column_name) AS (
    SELECT 'applies', unnest(['report_channel', 'apply_device_channel', 'subscription'])
    UNION ALL SELECT 'contacts', unnest(['origem', 'descricao', 'subscription'])
    UNION ALL SELECT 'job-organic-logged-searches', unnest(['browser_device', 'subscription', 'keywords_stem'])
    UNION ALL SELECT 'cv-organic-logged-searches', unnest(['has_filters', 'keywords_stem'])
), stored AS (
    SELECT 'applies' AS dataset, year, month, report_channel, apply_device_channel, subscription FROM enrich_applies
    UNION ALL BY NAME SELECT 'contacts' AS dataset, year, month, origem, descricao, subscription FROM enrich_contacts
    UNION ALL BY NAME
    SELECT 'job-organic-logged-searches' AS dataset, year, month, browser_device, subscription, keywords_stem
    FROM enrich_job_searches
    UNION ALL BY NAME
    SELECT 'cv-organic-logged-searches' AS dataset, year, month, has_filters::VARCHAR AS has_filters, keywords_stem
    FROM enrich_cv_searches
), counts AS (
    SELECT dataset, column_name, value, count(*) FILTER (month = 3) AS now, count(*) FILTER (month <> 3) AS before,
           sum(now) OVER per_column AS all_now, sum(before) OVER per_column AS all_before
    FROM stored UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        report_channel, apply_device_channel, subscription, origem, descricao,
        browser_device, keywords_stem, has_filters
    ))
    WHERE make_date(year, month, 1) BETWEEN '2023-12-01' AND '2024-03-01'
    GROUP BY dataset, column_name, value
    WINDOW per_column AS (PARTITION BY dataset, column_name)
)
SELECT dataset, column_name,
       coalesce(sum(now), 0)::BIGINT AS month_rows, coalesce(sum(before), 0)::BIGINT AS baseline_rows,
       coalesce(sum(now) FILTER (value IS NULL), 0)::BIGINT AS month_nulls,
       coalesce(sum(before) FILTER (value IS NULL), 0)::BIGINT AS baseline_nulls,
       count(value) FILTER (before = 0) AS new_values,
       sum(abs(now * all_before - before * all_now)) / nullif(2 * month_rows * baseline_rows, 0) AS shift,
       coalesce(5 * sum(abs(now * all_before - before * all_now)) <= nullif(2 * month_rows * baseline_rows, 0), false)
           AS passed
FROM checks LEFT JOIN counts USING (dataset, column_name)
GROUP BY dataset, column_name
