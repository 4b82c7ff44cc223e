-- uses: extract_job_searches, extract_apply_attempts, extract_applies, extract_contacts, extract_cv_searches, plan_tier
WITH events AS (
    SELECT 'search' AS kind, usr_id, search_date AS date, NULL::BIGINT AS other_id FROM extract_job_searches
    UNION ALL SELECT 'attempt', usr_id, apply_attempt_date, NULL FROM extract_apply_attempts
    UNION ALL SELECT 'apply', usr_id, apply_date, vag_id FROM extract_applies
    UNION ALL SELECT 'contact', usr_id, contact_date, emp_id FROM extract_contacts
    UNION ALL SELECT 'impression', try_cast(entry AS BIGINT), search_date, NULL
    FROM (SELECT unnest(usr_ids) AS entry, search_date FROM extract_cv_searches)
    WHERE try_cast(entry AS BIGINT)::VARCHAR = entry
), counts AS (
    SELECT usr_id, date_trunc('month', date)::DATE AS month_start,
           count(*) FILTER (kind = 'search') AS searches, count(*) FILTER (kind = 'attempt') AS attempts,
           count(*) FILTER (kind = 'apply') AS applies, count(*) FILTER (kind = 'contact') AS contacts,
           count(*) FILTER (kind = 'impression') AS impressions,
           count(DISTINCT other_id) FILTER (kind = 'apply') AS jobs_applied,
           count(DISTINCT other_id) FILTER (kind = 'contact') AS employers,
           (count(DISTINCT date) FILTER (kind IN ('search', 'attempt', 'apply')))::INTEGER AS active_days
    FROM events
    WHERE usr_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), tiers AS (
    SELECT usr_id, month_start, coalesce(subscription, 'Não Consta') AS subscription
    FROM (SELECT DISTINCT month_start, last_day(month_start) + INTERVAL '23:59:59' AS moment FROM counts)
    JOIN subscription_history s ON moment BETWEEN s.valid_from AND s.valid_to
    LEFT JOIN plan_history p ON p.plan_id = s.plan_id AND moment BETWEEN p.valid_from AND p.valid_to
    LEFT JOIN plan_tier USING (plan_key)
    QUALIFY row_number() OVER (
        PARTITION BY usr_id, moment ORDER BY s.valid_from DESC, s.plan_id DESC NULLS LAST, plan_key DESC
    ) = 1
)
SELECT * FROM counts LEFT JOIN tiers USING (usr_id, month_start)
