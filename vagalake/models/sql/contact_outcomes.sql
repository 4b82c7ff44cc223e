-- Whether each current application was followed by a contact within two weeks.
-- uses: upsert_applies
SELECT apply_id, apply_date, score,
       EXISTS (FROM contacts_src c
               WHERE c.usr_id = a.usr_id AND c.vag_id = a.vag_id
                 AND contact_ts BETWEEN apply_datetime AND apply_datetime + INTERVAL 14 DAY) AS contacted
FROM upsert_applies a
WHERE apply_datetime IS NOT NULL AND usr_id IS NOT NULL AND vag_id IS NOT NULL
