SELECT property_id, CAST(date_trunc('hour', event_ts) AS TIMESTAMP) AS hour_start, {channel:source_medium} AS channel_group,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN transaction_id END) AS orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue
FROM (SELECT DISTINCT * FROM traffic_events
      WHERE event_name IN ('purchase', 'refund')
        AND date_diff('microsecond', event_ts, received_at) <= 259200000000) e
GROUP BY ALL
