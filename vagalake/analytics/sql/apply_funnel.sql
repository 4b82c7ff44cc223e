-- uses: enrich_apply_attempts, extract_contacts
WITH first_attempts AS (
    SELECT usr_id, vag_id, apply_attempt_datetime, make_date(year, month, 1) AS month_start,
           coalesce(report_channel, 'Indefinido') AS channel
    FROM enrich_apply_attempts
    WHERE usr_id IS NOT NULL AND vag_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY usr_id, vag_id ORDER BY apply_attempt_datetime, attempt_id, channel) = 1
), with_apply AS (
    SELECT *, (SELECT min(apply_datetime)::DATE FROM applies_src a
               WHERE a.usr_id = f.usr_id AND a.vag_id = f.vag_id
                 AND apply_datetime >= apply_attempt_datetime) AS applied_on
    FROM first_attempts f
), with_contact AS (
    SELECT *, EXISTS (FROM extract_contacts c
                      WHERE c.usr_id = f.usr_id AND c.vag_id = f.vag_id AND contact_date >= applied_on) AS reached
    FROM with_apply f
)
SELECT month_start, channel, count(*) AS attempted, count(applied_on) AS applied,
       count(*) FILTER (reached) AS contacted,
       applied / attempted AS apply_rate, contacted / nullif(applied, 0) AS contact_rate
FROM with_contact
GROUP BY month_start, channel
