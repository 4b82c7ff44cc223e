WITH keys AS (
    SELECT 'applies_src' AS source_table, 'origin_id' AS key_column, origin_id AS key,
           origin_id IN (SELECT origin_id FROM dim_origin) AS known FROM applies_src
    UNION ALL SELECT 'applies_src', 'plan_key', plan_key,
           plan_key IN (SELECT plan_key FROM plan_history) FROM applies_src
    UNION ALL SELECT 'applies_src', 'vag_id', vag_id,
           vag_id IN (SELECT vag_id FROM postings_src) FROM applies_src
    UNION ALL SELECT 'attempts_src', 'origin_id', origin_id,
           origin_id IN (SELECT origin_id FROM dim_origin) FROM attempts_src
    UNION ALL SELECT 'attempts_src', 'plan_key', plan_key,
           plan_key IN (SELECT plan_key FROM plan_history) FROM attempts_src
    UNION ALL SELECT 'contacts_src', 'contact_type_key', contact_type_key,
           contact_type_key IN (SELECT contact_type_key FROM dim_contact_type) FROM contacts_src
    UNION ALL SELECT 'contacts_src', 'date_key', date_key,
           date_key IN (SELECT date_key FROM dim_date) FROM contacts_src
    UNION ALL SELECT 'contacts_src', 'usr_id', usr_id,
           usr_id IN (SELECT usr_id FROM subscription_history) FROM contacts_src
    UNION ALL SELECT 'postings_src', 'attendant_key', attendant_key,
           attendant_key IN (SELECT attendant_key FROM dim_attendant) FROM postings_src
    UNION ALL SELECT 'active_jobs_src', 'snapshot_date_key', snapshot_date_key,
           snapshot_date_key IN (SELECT date_key FROM dim_date) FROM active_jobs_src
    UNION ALL SELECT 'active_jobs_src', 'attendant_key', attendant_key,
           attendant_key IN (SELECT attendant_key FROM dim_attendant) FROM active_jobs_src
    UNION ALL SELECT 'subscription_history', 'plan_id', plan_id,
           plan_id IN (SELECT plan_id FROM plan_history) FROM subscription_history
), whole_rows(source_table, key_columns, n) AS (
    SELECT 'applies_src', ['origin_id', 'plan_key', 'vag_id'], count(*) FROM (SELECT DISTINCT * FROM applies_src)
    UNION ALL SELECT 'attempts_src', ['origin_id', 'plan_key'], count(*) FROM (SELECT DISTINCT * FROM attempts_src)
    UNION ALL SELECT 'contacts_src', ['contact_type_key', 'date_key', 'usr_id'], count(*)
           FROM (SELECT DISTINCT * FROM contacts_src)
    UNION ALL SELECT 'postings_src', ['attendant_key'], count(*) FROM (SELECT DISTINCT * FROM postings_src)
    UNION ALL SELECT 'active_jobs_src', ['snapshot_date_key', 'attendant_key'], count(*)
           FROM (SELECT DISTINCT * FROM active_jobs_src)
    UNION ALL SELECT 'subscription_history', ['plan_id'], count(*) FROM (SELECT DISTINCT * FROM subscription_history)
)
SELECT source_table, key_column, count(keys.key_column) AS row_count, row_count - count(key) AS null_keys,
       count(key) FILTER (NOT known) AS orphan_rows, count(DISTINCT key) FILTER (NOT known) AS orphan_keys,
       row_count - n AS repeated_rows
FROM (SELECT source_table, unnest(key_columns) AS key_column, n FROM whole_rows)
LEFT JOIN keys USING (source_table, key_column)
GROUP BY source_table, key_column, n
