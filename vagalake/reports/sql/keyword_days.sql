-- The three months over which keywords are counted, and the same months a year earlier.
-- uses: report_days
SELECT cal_date, CASE year WHEN 2024 THEN '3 Months' ELSE 'YoY' END AS period FROM report_days WHERE month <= 3
