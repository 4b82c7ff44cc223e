-- uses: chart_segments
SELECT category, stats, share, total, share_label, stats_label, total_label
FROM chart_segments WHERE chart = 'channel share'
