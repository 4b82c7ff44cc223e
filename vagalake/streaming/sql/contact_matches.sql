SELECT DISTINCT contact_id, apply_id, apply_datetime, usr_id, vag_id, emp_id, contact_ts,
       (epoch_us(contact_ts) - epoch_us(apply_datetime)) / 3600e6 AS wait_hours
FROM applies_src JOIN contacts_src USING (usr_id, vag_id)
WHERE contact_ts BETWEEN apply_datetime AND apply_datetime + INTERVAL 14 DAY
