WITH t AS (
  SELECT transaction_id, arg_min({'p': property_id, 's': source_medium, 'r': revenue}, (event_ts, event_id)) AS f
  FROM traffic_events WHERE event_name = 'purchase' AND transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT f.p AS property_id, {channel:f.s} AS channel_group, count(*) AS orders,
       quantile_disc(f.r, 0.5) AS p50, quantile_disc(f.r, 0.9) AS p90, quantile_disc(f.r, 0.99) AS p99
FROM t GROUP BY ALL
