WITH x AS (
  SELECT unnest(['day', 'month', 'all']) AS period, s.start_ts, p.point_of_sale, s.channel_group, {fill:s.source_medium} AS source_medium,
         {fill:s.campaign} AS campaign, s.user_pseudo_id, s.purchases, s.revenue
  FROM {session_facts} s JOIN analytics_properties p USING (property_id)
  WHERE s.start_ts >= '2025-01-01'
), d AS (
  SELECT *, CASE period WHEN 'day' THEN CAST(start_ts AS DATE) WHEN 'month' THEN CAST(date_trunc('month', start_ts) AS DATE)
            ELSE DATE '2025-01-01' END AS period_start FROM x
)
SELECT period, period_start, point_of_sale, channel_group, source_medium, campaign, count(*) AS sessions,
       count(DISTINCT user_pseudo_id) AS users, CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
FROM d
GROUP BY GROUPING SETS (
  (period, period_start), (period, period_start, channel_group), (period, period_start, channel_group, source_medium),
  (period, period_start, channel_group, source_medium, campaign),
  (period, period_start, point_of_sale), (period, period_start, point_of_sale, channel_group),
  (period, period_start, point_of_sale, channel_group, source_medium),
  (period, period_start, point_of_sale, channel_group, source_medium, campaign))
