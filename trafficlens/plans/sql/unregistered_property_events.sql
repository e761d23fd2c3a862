WITH e AS (
  SELECT DISTINCT event_id, property_id, event_ts, user_pseudo_id, session_id FROM traffic_events
  WHERE property_id NOT IN (SELECT property_id FROM analytics_properties)
)
SELECT property_id, strftime(event_ts, '%Y-%m-%d') AS event_date, count(*) AS events,
       count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT CASE WHEN session_id IS NOT NULL THEN {'u': user_pseudo_id, 's': session_id} END) AS sessions
FROM e GROUP BY ALL
