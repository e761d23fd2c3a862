WITH e AS (SELECT DISTINCT * FROM traffic_events),
t AS (
  SELECT transaction_id, arg_min({'p': property_id, 'u': user_pseudo_id, 's': session_id, 'at': event_ts, 'm': source_medium,
                                  'c': campaign, 'r': revenue}, (event_ts, event_id)) AS f
  FROM e WHERE event_name = 'purchase' AND transaction_id IS NOT NULL GROUP BY transaction_id
), r AS (
  SELECT transaction_id, sum(revenue) AS refunded FROM e WHERE event_name = 'refund' GROUP BY transaction_id
)
SELECT t.transaction_id, t.f.p AS property_id, k.person_id, t.f.u AS user_pseudo_id, t.f.s AS session_id, t.f.at AS ordered_at,
       CASE WHEN t.f.s IS NULL THEN t.f.m ELSE s.source_medium END AS source_medium,
       CASE WHEN t.f.s IS NULL THEN t.f.c ELSE s.campaign END AS campaign,
       CASE WHEN t.f.s IS NULL THEN {channel:t.f.m} ELSE s.channel_group END AS channel_group,
       CAST(coalesce(t.f.r, 0) AS DECIMAL(38, 2)) AS revenue, CAST(coalesce(r.refunded, 0) AS DECIMAL(38, 2)) AS refunded,
       CAST(coalesce(t.f.r, 0) + coalesce(r.refunded, 0) AS DECIMAL(38, 2)) AS net_revenue,
       row_number() OVER o AS order_number,
       (epoch_us(t.f.at) - epoch_us(lag(t.f.at) OVER o)) / 86400e6 AS days_since_previous
FROM t JOIN {client_persons} k ON k.user_pseudo_id = t.f.u
LEFT JOIN {session_facts} s ON s.user_pseudo_id = t.f.u AND s.session_id = t.f.s
LEFT JOIN r ON r.transaction_id = t.transaction_id
WINDOW o AS (PARTITION BY k.person_id ORDER BY t.f.at, t.transaction_id COLLATE C)
