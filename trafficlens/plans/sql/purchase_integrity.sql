WITH e AS (
  SELECT DISTINCT event_id, transaction_id, event_name, event_ts, revenue FROM traffic_events
  WHERE event_name IN ('purchase', 'refund') AND (transaction_id IS NOT NULL OR event_name = 'purchase')
)
SELECT transaction_id,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchase_events,
       count(*) FILTER (WHERE event_name = 'refund') AS refund_events,
       CAST(coalesce(sum(revenue) FILTER (WHERE event_name = 'purchase'), 0) AS DECIMAL(28, 2)) AS purchase_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE event_name = 'refund'), 0) AS DECIMAL(28, 2)) AS refund_revenue,
       count(*) FILTER (WHERE event_name = 'purchase') > 1 AS double_fired,
       min(event_ts) FILTER (WHERE event_name = 'purchase') AS first_purchase_ts
FROM e GROUP BY transaction_id
