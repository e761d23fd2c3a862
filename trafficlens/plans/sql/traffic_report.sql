SELECT property_id,
       strftime(event_ts, '%Y%m%d') AS report_date,
       source_medium,
       campaign,
       CAST(count(DISTINCT CASE WHEN session_id IS NOT NULL THEN {'u': user_pseudo_id, 's': session_id} END) AS BIGINT) AS sessions,
       CAST(count(DISTINCT CASE WHEN event_name = 'purchase' THEN transaction_id END) AS BIGINT) AS transactions,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue
FROM (SELECT DISTINCT * FROM traffic_events) e
WHERE CAST(event_ts AS DATE) BETWEEN DATE '2025-01-01' AND current_date
GROUP BY ALL
