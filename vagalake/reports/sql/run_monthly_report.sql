-- uses: chart_segments
SELECT category AS section, channel, year, month_num AS month, stats, stats_label
FROM chart_segments WHERE chart = 'monthly total'
