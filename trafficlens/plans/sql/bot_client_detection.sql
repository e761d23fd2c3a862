WITH e AS (SELECT DISTINCT * FROM traffic_events),
u AS (
  SELECT user_pseudo_id, count(*) AS events,
         count(DISTINCT CAST(event_ts AS DATE)) AS days_active,
         count(DISTINCT session_id) AS sessions,
         count(*) FILTER (WHERE event_name = 'purchase') AS purchases
  FROM e GROUP BY user_pseudo_id
)
SELECT user_pseudo_id, events, events / (SELECT count(*) FROM e) AS share_of_events, days_active, sessions, purchases
FROM u WHERE events > 0.05 * (SELECT count(*) FROM e)
