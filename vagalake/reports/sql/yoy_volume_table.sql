-- uses: chart_segments
SELECT channel, year, month_num, month_year, period,
       row_number() OVER (PARTITION BY channel ORDER BY year, month_num)::INT AS place, stats, stats_label
FROM chart_segments WHERE chart = 'monthly total' AND category = 'contacts'
