-- uses: job_impressions
SELECT apply_id, apply_datetime, usr_id, vag_id, search_datetime, keywords, result_rank,
       year(apply_datetime)::INT AS year, month(apply_datetime)::INT AS month, day(apply_datetime)::INT AS day
FROM applies_src JOIN job_impressions USING (usr_id)
WHERE shown = vag_id::VARCHAR AND search_datetime BETWEEN apply_datetime - INTERVAL 24 HOUR AND apply_datetime
QUALIFY row_number() OVER (
    PARTITION BY apply_id, apply_datetime, usr_id, vag_id
    ORDER BY search_datetime DESC, result_rank, keywords NULLS LAST
) = 1
