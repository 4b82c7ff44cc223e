-- uses: parsed_logs
SELECT try_cast(request ->> '$.user.candidate_id' AS BIGINT) AS usr_id,
       CASE WHEN lower(x_is_subscriber) IN ('true', '1') THEN true
            WHEN lower(x_is_subscriber) IN ('false', '0') THEN false END AS is_subscriber,
       x_solr_jobids AS jobids,
       coalesce((request ->> '$.query.filters.jobs.is_premium_job_ad') = 'true', false)::INT AS is_pja,
       local_time AS search_datetime,
       x_query_classification AS query_classification,
       request ->> '$.query.keywords' AS keywords,
       CASE WHEN json_type(request, '$.query.filters.jobs') = 'OBJECT'
            THEN request ->> '$.query.filters.jobs' END AS filters,
       request ->> '$.api.origin' AS origin,
       request ->> '$.browser.device' AS browser_device,
       local_time::DATE AS search_date,
       row_number() OVER () AS aux_id,
       year(lake_day)::INT AS year, month(lake_day)::INT AS month, day(lake_day)::INT AS day
FROM parsed_logs
WHERE lake_day IS NOT NULL AND engine = 'job-search' AND uri = '/1.0/search/jobs' AND status = '200'
  AND x_solr_jobids <> '' AND try_cast(found ->> '$.jobAds' AS DECIMAL(38, 6)) > 0
  AND (request ->> '$.api.service') = 'search'
  AND origin IN ('web_search', 'ios_search', 'android_search', 'cloud_search', 'candidate_area')
