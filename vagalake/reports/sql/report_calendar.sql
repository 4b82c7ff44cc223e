WITH current_days AS (
    SELECT *, unnest(generate_series(report_month - to_months(months_back),
                                     last_day(report_month), INTERVAL 1 DAY)) AS day
    FROM (VALUES (DATE '2024-03-01', 5, 1), (DATE '2024-03-01', 11, 2),
                 (DATE '2024-02-01', 0, 1), (DATE '2025-02-01', 0, 1))
         AS requests(report_month, months_back, years_back)
), moved AS (
    SELECT *, (day - to_years(years::INT))::DATE AS cal_date
    FROM (SELECT *, unnest(range(years_back + 1)) AS years FROM current_days)
    WHERE day(cal_date) = day(day)
)
SELECT DISTINCT report_month, months_back, years_back, cal_date,
       CASE WHEN cal_date >= report_month - to_months(months_back) THEN 'Atual' ELSE 'YoY' END AS period,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][month(cal_date)] AS month_name,
       left(month_name, 3) || strftime(cal_date, '/%y') AS month_year,
       CASE WHEN isodow(cal_date) >= 6 THEN 'Fim de Semana'
            WHEN cal_date IN (SELECT cal_date FROM dim_date WHERE is_holiday) THEN 'Feriado'
            ELSE 'Dia Útil' END AS day_type
FROM moved
