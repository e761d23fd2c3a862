WITH d AS {dashboard_export_from_pages},
a AS (
  SELECT point_of_sale, report_date, channel_group,
         coalesce(sum({parse_int:sessions}), 0) AS report_sessions,
         coalesce(sum(coalesce({parse_int:transactions}, 0)), 0) AS report_transactions,
         coalesce(sum(CASE WHEN isnan({parse_float:revenue}) THEN 0 ELSE {parse_float:revenue} END), 0) AS report_revenue
  FROM d GROUP BY ALL
), b AS (
  SELECT point_of_sale, report_date, channel_group, sum(sessions) AS event_sessions,
         sum(transactions) AS event_transactions, sum(CAST(revenue AS DOUBLE)) AS event_revenue
  FROM {dashboard_export_from_events} e
  WHERE report_date IN (SELECT report_date FROM d)
  GROUP BY ALL
)
SELECT coalesce(a.point_of_sale, b.point_of_sale) AS point_of_sale,
       coalesce(a.report_date, b.report_date) AS report_date,
       coalesce(a.channel_group, b.channel_group) AS channel_group,
       CAST(coalesce(report_sessions, 0) AS BIGINT) AS report_sessions,
       CAST(coalesce(event_sessions, 0) AS BIGINT) AS event_sessions,
       CAST(coalesce(event_sessions, 0) - coalesce(report_sessions, 0) AS BIGINT) AS sessions_diff,
       CAST(coalesce(report_transactions, 0) AS BIGINT) AS report_transactions,
       CAST(coalesce(event_transactions, 0) AS BIGINT) AS event_transactions,
       CAST(coalesce(event_transactions, 0) - coalesce(report_transactions, 0) AS BIGINT) AS transactions_diff,
       CAST(coalesce(report_revenue, 0) AS DOUBLE) AS report_revenue,
       CAST(coalesce(event_revenue, 0) AS DOUBLE) AS event_revenue,
       CAST(coalesce(event_revenue, 0) - coalesce(report_revenue, 0) AS DOUBLE) AS revenue_diff
FROM a FULL OUTER JOIN b
  ON a.point_of_sale = b.point_of_sale AND a.report_date = b.report_date AND a.channel_group = b.channel_group
