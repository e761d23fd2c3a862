WITH flags AS (
  SELECT user_pseudo_id, session_id,
         bool_or(event_name = 'view_item') AS v, bool_or(event_name = 'add_to_cart') AS a,
         bool_or(event_name = 'begin_checkout') AS b, bool_or(event_name = 'purchase') AS p
  FROM traffic_events WHERE session_id IS NOT NULL GROUP BY ALL
)
SELECT s.property_id, strftime(s.start_ts, '%Y-%m') AS month, s.channel_group, count(*) AS sessions,
       count(*) FILTER (WHERE v) AS view_item, count(*) FILTER (WHERE a) AS add_to_cart,
       count(*) FILTER (WHERE b) AS begin_checkout, count(*) FILTER (WHERE p) AS purchase
FROM {session_facts} s JOIN flags USING (user_pseudo_id, session_id)
GROUP BY ALL
