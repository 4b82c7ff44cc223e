-- uses: extract_job_searches, extract_cv_searches
WITH searches AS (
    SELECT 'jobs' AS side, filters, make_date(year, month, day) AS lake_day,
           ['city_id', 'contract_type_id', 'exclude_aggregator', 'hierarchical_level_id', 'is_premium_job_ad',
            'ppd_profile_id', 'professional_area_id', 'recency_in_days', 'region_id', 'salary_range_id',
            'segment_id', 'state_id', 'work_model'] AS declared_keys
    FROM extract_job_searches
    UNION ALL
    SELECT 'cvs', filters, make_date(year, month, day),
           ['age_id', 'city_id', 'country_id', 'disability_profile_id', 'filter_query', 'gender', 'geolocation',
            'hierarchical_level_id', 'is_employed', 'languages', 'professional_area_id', 'profile_id',
            'region_id', 'salary_range_id', 'state_id', 'updated_date', 'zone']
    FROM extract_cv_searches
)
SELECT side, filter_key, count(*) AS searches, count(*) FILTER ((filters ->> filter_key) IS NULL) AS null_values,
       min(lake_day) AS first_day, max(lake_day) AS last_day, list_contains(declared_keys, filter_key) AS declared
FROM (SELECT *, unnest(json_keys(filters)) AS filter_key FROM searches)
GROUP BY ALL
