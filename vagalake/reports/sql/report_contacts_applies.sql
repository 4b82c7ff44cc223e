-- uses: merge_contacts_applies, report_days
WITH kept AS (
    SELECT * FROM merge_contacts_applies JOIN report_days ON cal_date = contact_date
), counted AS (
    SELECT report_channel, subscription, cal_date,
           count(*) AS contacts, count(DISTINCT [usr_id]) AS ids
    FROM kept GROUP BY ALL
    UNION ALL
    SELECT *, unnest((SELECT list(cal_date) FROM report_days ANTI JOIN kept USING (cal_date))), 0, 0
    FROM (SELECT DISTINCT report_channel, subscription FROM kept)
)
SELECT report_channel, subscription, year, month, day, contacts, ids,
       contacts / greatest(ids, 1) AS contacts_per_ids, day_type
FROM counted JOIN report_days USING (cal_date)
