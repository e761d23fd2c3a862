WITH s AS {session_facts},
t AS (
  SELECT transaction_id,
         arg_min({'event_ts': event_ts, 'property_id': property_id, 'u': user_pseudo_id, 'sid': session_id, 'revenue': revenue},
                 (event_ts, event_id)) AS f
  FROM traffic_events WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
  GROUP BY transaction_id
), tx AS (
  SELECT t.transaction_id, t.f.property_id AS property_id, strftime(t.f.event_ts, '%Y-%m') AS month, t.f.revenue AS revenue,
         t.f.u AS user_pseudo_id, s.start_ts AS pstart, s.channel_group AS pchannel
  FROM t JOIN s ON s.user_pseudo_id = t.f.u AND s.session_id = t.f.sid
), c AS (
  SELECT tx.transaction_id, arg_max(s.channel_group, (s.start_ts, s.session_id)) AS ch
  FROM tx JOIN s ON s.user_pseudo_id = tx.user_pseudo_id
   AND s.start_ts BETWEEN tx.pstart - INTERVAL 90 DAY AND tx.pstart AND s.channel_group <> 'Direct'
  GROUP BY tx.transaction_id
)
SELECT tx.*, coalesce(c.ch, tx.pchannel) AS last_non_direct_channel
FROM tx LEFT JOIN c USING (transaction_id)
