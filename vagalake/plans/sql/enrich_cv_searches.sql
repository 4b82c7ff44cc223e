-- uses: extract_cv_searches, keyword_forms
SELECT s.*,
       filters ->> 'age_id' AS age_id,
       filters ->> 'city_id' AS city_id,
       filters ->> 'country_id' AS country_id,
       filters ->> 'disability_profile_id' AS disability_profile_id,
       filters ->> 'filter_query' AS filter_query,
       filters ->> 'gender' AS gender,
       filters ->> 'geolocation' AS geolocation,
       filters ->> 'hierarchical_level_id' AS hierarchical_level_id,
       filters ->> 'is_employed' AS is_employed,
       filters ->> 'languages' AS languages,
       filters ->> 'professional_area_id' AS professional_area_id,
       filters ->> 'profile_id' AS profile_id,
       filters ->> 'region_id' AS region_id,
       filters ->> 'salary_range_id' AS salary_range_id,
       filters ->> 'state_id' AS state_id,
       filters ->> 'updated_date' AS updated_date,
       filters ->> 'zone' AS zone,
       keywords_norm, keywords_stem
FROM extract_cv_searches s LEFT JOIN keyword_forms USING (keywords)
