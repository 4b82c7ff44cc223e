-- uses: extract_contacts, enrich_applies
SELECT contact_id, usr_id, vag_id, emp_id, contact_date, apply_id, apply_date, report_channel, subscription,
       c.year, c.month, c.day
FROM extract_contacts c JOIN enrich_applies USING (usr_id, vag_id)
WHERE apply_date <= contact_date
QUALIFY row_number() OVER (
    PARTITION BY contact_id ORDER BY apply_datetime DESC, apply_id DESC, report_channel NULLS LAST, subscription
) = 1
