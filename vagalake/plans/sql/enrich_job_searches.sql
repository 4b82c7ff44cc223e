-- uses: extract_job_searches, keyword_forms, user_plan_snapshot, query_tags
WITH plans AS (
    SELECT * FROM user_plan_snapshot
    QUALIFY row_number() OVER (
        PARTITION BY usr_id, plan_date ORDER BY valid_from DESC, plan_id DESC NULLS LAST, plan_key DESC NULLS LAST
    ) = 1
)
SELECT s.*,
       filters ->> 'city_id' AS city_id,
       filters ->> 'contract_type_id' AS contract_type_id,
       filters ->> 'exclude_aggregator' AS exclude_aggregator,
       filters ->> 'hierarchical_level_id' AS hierarchical_level_id,
       filters ->> 'is_premium_job_ad' AS is_premium_job_ad,
       filters ->> 'ppd_profile_id' AS ppd_profile_id,
       filters ->> 'professional_area_id' AS professional_area_id,
       filters ->> 'recency_in_days' AS recency_in_days,
       filters ->> 'region_id' AS region_id,
       filters ->> 'salary_range_id' AS salary_range_id,
       filters ->> 'segment_id' AS segment_id,
       filters ->> 'state_id' AS state_id,
       filters ->> 'work_model' AS work_model,
       keywords_norm, keywords_stem, search_date + INTERVAL '23:59:59.999' AS join_date,
       plan_id, p.user_plan, p.user_plan_price, p.subscription, fl_paid_user, query_classification_tags
FROM extract_job_searches s
LEFT JOIN keyword_forms USING (keywords)
LEFT JOIN query_tags USING (query_classification)
LEFT JOIN plans p ON p.usr_id = s.usr_id AND plan_date = make_date(year, month, day)
LEFT JOIN plan_tier USING (plan_key)
