WITH s AS {session_facts},
t AS (
  SELECT transaction_id, arg_min({'property_id': property_id, 'u': user_pseudo_id, 'sid': session_id, 'revenue': revenue},
                                 (event_ts, event_id)) AS f
  FROM traffic_events WHERE event_name = 'purchase' AND transaction_id IS NOT NULL GROUP BY transaction_id
), v AS (
  SELECT t.transaction_id, t.f.property_id AS property_id, t.f.revenue AS revenue, o.start_ts AS last_start, s.start_ts,
         s.channel_group,
         row_number() OVER (PARTITION BY t.transaction_id ORDER BY s.session_id = o.session_id, s.start_ts, s.session_id) AS nth
  FROM t JOIN s o ON o.user_pseudo_id = t.f.u AND o.session_id = t.f.sid
  JOIN s ON s.user_pseudo_id = t.f.u AND s.start_ts BETWEEN o.start_ts - INTERVAL 90 DAY AND o.start_ts
), m AS (
  SELECT *, channel_group IS DISTINCT FROM lag(channel_group) OVER (PARTITION BY transaction_id ORDER BY nth) AS turn FROM v
), p AS (
  SELECT transaction_id, property_id, revenue, string_agg(channel_group, ' > ' ORDER BY nth) FILTER (WHERE turn) AS path,
         count(*) AS n, epoch_us(last_start) - epoch_us(min(start_ts)) AS us
  FROM m GROUP BY transaction_id, property_id, revenue, last_start
)
SELECT property_id, path, count(*) AS transactions, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38, 2)) AS revenue,
       avg(n) AS mean_sessions, avg(us / 86400e6) AS mean_days
FROM p GROUP BY ALL
