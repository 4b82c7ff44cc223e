-- uses: chart_segments
SELECT split_part(chart, ' by ', 1) AS section, split_part(chart, ' by ', 2) AS breakdown,
       channel, year, month_num, month, month_year, period, category, stats, share, total,
       if(legible, share_label, NULL) AS share_label, if(legible, stats_label, NULL) AS stats_label, total_label
FROM chart_segments WHERE chart LIKE '% by %'
