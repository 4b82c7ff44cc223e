WITH listed AS (
    SELECT DISTINCT vag_id, cal_date, dense_rank() OVER (ORDER BY cal_date) AS snapshot
    FROM active_jobs_src JOIN dim_date ON date_key = snapshot_date_key
    WHERE cal_date IS NOT NULL
), marked AS (
    SELECT *, lag(snapshot) OVER (PARTITION BY vag_id ORDER BY cal_date) IS DISTINCT FROM snapshot - 1 AS starts
    FROM listed
), numbered AS (
    SELECT *, (count_if(starts) OVER (PARTITION BY vag_id ORDER BY cal_date))::INT AS spell_number FROM marked
)
SELECT vag_id, spell_number, min(cal_date) AS first_day, max(cal_date) AS last_day, count(*)::INT AS listed_days,
       max(cal_date) = (SELECT max(cal_date) FROM listed) AS still_live
FROM numbered
GROUP BY vag_id, spell_number
