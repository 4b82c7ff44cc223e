-- The months of the report window, with their labels.
-- uses: report_calendar
SELECT DISTINCT year(cal_date)::INT AS year, month(cal_date)::INT AS month_num, left(month_name, 3) AS month,
       month_year, period
FROM report_calendar
WHERE report_month = '2024-03-01' AND months_back = 5
