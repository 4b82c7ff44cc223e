-- uses: extract_contacts
SELECT *, row_number() OVER ranking AS place, contacts / sum(contacts) OVER whole_month AS share,
       sum(contacts) OVER ranking / sum(contacts) OVER whole_month AS running_share, emp_id IN (901, 902) AS blocked
FROM (SELECT make_date(year, month, 1) AS month_start, emp_id,
             count(*) AS contacts, count(DISTINCT usr_id) AS candidates
      FROM extract_contacts WHERE emp_id IS NOT NULL GROUP BY ALL)
WINDOW whole_month AS (PARTITION BY month_start), ranking AS (PARTITION BY month_start ORDER BY contacts DESC, emp_id)
