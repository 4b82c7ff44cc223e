-- uses: extract_standout
SELECT date_trunc('month', standout_date)::DATE AS month_start, standout_level, count(*) AS rankings,
       avg(place) AS mean_place, avg(free_place - place) AS mean_places_gained,
       count(*) FILTER (free_place > 10 AND place <= 10) AS lifted_to_first_page
FROM (SELECT standout_date, try_cast(non_paying_position AS BIGINT) AS free_place,
             unnest(['100', '200', '300', '400']) AS standout_level,
             try_cast(unnest([position_100, position_200, position_300, position_400]) AS BIGINT) AS place
      FROM extract_standout)
WHERE standout_date IS NOT NULL AND free_place IS NOT NULL AND place IS NOT NULL
GROUP BY ALL
