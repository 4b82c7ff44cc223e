-- The six report months and the same months a year earlier.
-- uses: report_calendar
SELECT cal_date, year(cal_date)::INT AS year, month(cal_date)::INT AS month, strftime(cal_date, '%d') AS day, day_type
FROM report_calendar
WHERE report_month = '2024-03-01' AND months_back = 5
