WITH r AS (
  SELECT property_id, strftime(event_ts, '%Y%m%d') AS report_date, source_medium, campaign,
         CAST(count(DISTINCT CASE WHEN session_id IS NOT NULL THEN {'u': user_pseudo_id, 's': session_id} END) AS BIGINT) AS sessions,
         CAST(count(DISTINCT CASE WHEN event_name = 'purchase' THEN transaction_id END) AS BIGINT) AS transactions,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue
  FROM (SELECT DISTINCT * FROM traffic_events
        WHERE date_diff('microsecond', event_ts, received_at) <= 259200000000) e
  WHERE CAST(event_ts AS DATE) BETWEEN DATE '2025-01-01' AND current_date
  GROUP BY ALL
)
SELECT p.point_of_sale,
       substr(r.report_date, 1, 4) || '-' || substr(r.report_date, 5, 2) || '-' || substr(r.report_date, 7, 2) AS report_date,
       {fill:r.source_medium} AS source_medium, {fill:r.campaign} AS campaign,
       r.sessions, r.transactions, r.revenue, {channel:r.source_medium} AS channel_group
FROM r JOIN analytics_properties p ON p.property_id = r.property_id
WHERE r.sessions > 0 OR r.revenue > 0
