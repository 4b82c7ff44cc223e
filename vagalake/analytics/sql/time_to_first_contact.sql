-- uses: enrich_applies
WITH first_applies AS (
    SELECT usr_id, vag_id, apply_datetime, coalesce(report_channel, 'Indefinido') AS channel, subscription
    FROM enrich_applies
    WHERE usr_id IS NOT NULL AND vag_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY usr_id, vag_id ORDER BY apply_datetime, apply_id, channel, subscription) = 1
), waits AS (
    SELECT *, (SELECT min(epoch_us(contact_ts) - epoch_us(apply_datetime)) / 3600e6 FROM contacts_src c
               WHERE c.usr_id = a.usr_id AND c.vag_id = a.vag_id AND contact_ts >= apply_datetime) AS wait
    FROM first_applies a
)
SELECT channel, subscription, count(*) AS pairs, count(wait) AS contacted,
       quantile_cont(wait, 0.5) AS median_hours, quantile_cont(wait, 0.9) AS p90_hours
FROM waits
GROUP BY channel, subscription
