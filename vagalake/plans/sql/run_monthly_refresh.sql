-- uses: raw_day_counts, merge_contacts_applies, report_days
WITH refreshed AS (
    SELECT * FROM raw_day_counts
    WHERE dataset IN ('applies', 'contacts') AND partition_date BETWEEN '2021-04-01' AND '2024-03-31'
       OR (dataset = 'logs-health-check' OR dataset LIKE '%-searches')
          AND partition_date IN (SELECT cal_date FROM report_days)
)
SELECT 'raw' AS layer, * FROM refreshed
UNION ALL
SELECT 'enriched', * FROM refreshed WHERE dataset <> 'logs-health-check'
UNION ALL
SELECT 'merged', 'contacts-applies', contact_date, count(*)
FROM merge_contacts_applies JOIN report_days ON cal_date = contact_date
GROUP BY contact_date
