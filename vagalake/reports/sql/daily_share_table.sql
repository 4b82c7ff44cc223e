-- uses: chart_segments
SELECT channel, year, month_num, month, day, category, stats, share, total,
       if(legible, share_label, NULL) AS share_label, if(legible, stats_label, NULL) AS stats_label, total_label
FROM chart_segments WHERE chart = 'daily share'
