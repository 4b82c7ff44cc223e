SELECT *, apply_datetime::DATE AS apply_date
FROM (SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM applies_src)
QUALIFY row_number() OVER (
    PARTITION BY apply_id
    ORDER BY loaded_at DESC, apply_datetime DESC NULLS LAST, usr_id DESC NULLS LAST, vag_id DESC NULLS LAST,
             origin_id DESC NULLS LAST, device_id DESC NULLS LAST, plan_key DESC NULLS LAST, score DESC NULLS LAST
) = 1
