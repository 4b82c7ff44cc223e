-- uses: job_impressions
SELECT is_pja, result_rank, count(*) AS impressions, count(*) FILTER (applied) AS converted,
       converted / impressions AS conversion_rate
FROM (SELECT *, EXISTS (FROM applies_src a
                        WHERE a.usr_id = i.usr_id AND vag_id::VARCHAR = shown
                          AND apply_datetime BETWEEN search_datetime AND search_datetime + INTERVAL 24 HOUR) AS applied
      FROM job_impressions i)
GROUP BY is_pja, result_rank
