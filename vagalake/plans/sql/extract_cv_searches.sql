-- uses: parsed_logs
WITH searches AS (
    SELECT *,
           CASE WHEN json_type(request, '$.user.company.subscriptions') = 'ARRAY'
                THEN json_extract(request, '$.user.company.subscriptions[*]') END AS plans,
           CASE WHEN json_type(response, '$.cvs') = 'ARRAY' THEN json_extract(response, '$.cvs[*]') END AS cvs,
           CASE WHEN json_type(request, '$.query.filters.cvs') = 'OBJECT'
                THEN request ->> '$.query.filters.cvs' END AS filters
    FROM parsed_logs
    WHERE lake_day IS NOT NULL AND appname = 'talent-search' AND suffix(uri, '/1.0/resumes/search')
      AND status = '200' AND (request ->> '$.api.origin') = 'recruiter_site'
)
SELECT local_time AS search_datetime,
       request ->> '$.api.origin' AS origin,
       try_cast(request ->> '$.user.id' AS BIGINT) AS recruiter_id,
       try_cast(request ->> '$.user.company.id' AS BIGINT) AS emp_id,
       [(plan ->> 'name') FOR plan IN plans] AS emp_plans,
       [(plan ->> 'id') FOR plan IN plans] AS emp_plan_ids,
       request ->> '$.query.keywords' AS keywords,
       coalesce(len(json_keys(filters)) > 0, false)::INT AS has_filters,
       filters,
       try_cast(x_solr_numresults AS INT) AS num_cvs,
       [(cv ->> 'cv_id') FOR cv IN cvs] AS cv_ids,
       [(cv ->> 'usr_id') FOR cv IN cvs] AS usr_ids,
       [(cv ->> 'standoutLevel') FOR cv IN cvs] AS usr_standout_level_ids,
       local_time::DATE AS search_date,
       row_number() OVER () AS aux_id,
       year(lake_day)::INT AS year, month(lake_day)::INT AS month, day(lake_day)::INT AS day
FROM searches
