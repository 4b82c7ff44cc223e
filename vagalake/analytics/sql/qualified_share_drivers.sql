-- uses: enrich_applies
WITH segments AS (
    SELECT month_start, channel, breakdown, segment, count(*) AS applies, count(*) FILTER (score >= 0.65) AS qualified
    FROM (
        SELECT date_trunc('month', apply_date)::DATE AS month_start, coalesce(report_channel, 'Indefinido') AS channel,
               score, subscription, apply_device_channel, origin_id::VARCHAR AS origin_id
        FROM enrich_applies WHERE score IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (segment FOR breakdown IN (subscription, apply_device_channel, origin_id))
    GROUP BY ALL
), compared AS (
    SELECT coalesce(n.month_start, (b.month_start + INTERVAL 1 YEAR)::DATE) AS month_start,
           coalesce(n.channel, b.channel) AS channel, coalesce(n.breakdown, b.breakdown) AS breakdown,
           coalesce(n.segment, b.segment) AS segment,
           coalesce(n.applies, 0) AS applies, coalesce(n.qualified, 0) AS qualified,
           coalesce(b.applies, 0) AS applies_before, coalesce(b.qualified, 0) AS qualified_before,
           coalesce(n.qualified / n.applies, b.qualified / b.applies) AS rate,
           coalesce(b.qualified / b.applies, n.qualified / n.applies) AS rate_before
    FROM segments n FULL JOIN segments b
      ON n.month_start = (b.month_start + INTERVAL 1 YEAR)::DATE AND n.channel = b.channel
     AND n.breakdown = b.breakdown AND n.segment IS NOT DISTINCT FROM b.segment
), weighed AS (
    SELECT *, applies / sum(applies) OVER chart AS weight,
           applies_before / sum(applies_before) OVER chart AS weight_before,
           (sum(qualified) OVER chart / sum(applies) OVER chart
            + sum(qualified_before) OVER chart / sum(applies_before) OVER chart) / 2 AS mean_share
    FROM compared
    WINDOW chart AS (PARTITION BY month_start, channel, breakdown)
    QUALIFY sum(applies) OVER chart > 0 AND sum(applies_before) OVER chart > 0
)
SELECT month_start, channel, breakdown, segment, applies, qualified, applies_before, qualified_before,
       (weight - weight_before) * ((rate + rate_before) / 2 - mean_share) AS mix_effect,
       (rate - rate_before) * (weight + weight_before) / 2 AS rate_effect
FROM weighed
