-- uses: enrich_applies
SELECT month_start, coalesce(named, 'Total') AS channel, coalesce(subscription, 'Total') AS subscription,
       count(*) AS applies, count(DISTINCT [usr_id]) AS ids, count(DISTINCT vag_id) AS jobs,
       count(*) FILTER (score >= 0.65) AS qualified
FROM (SELECT *, make_date(year, month, 1) AS month_start, coalesce(report_channel, 'Indefinido') AS named
      FROM enrich_applies)
GROUP BY month_start, CUBE (named, subscription)
