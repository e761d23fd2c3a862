WITH e AS (SELECT DISTINCT * FROM traffic_events WHERE session_id IS NOT NULL)
SELECT user_pseudo_id, session_id,
       arg_min(property_id, (event_ts, event_id)) AS property_id,
       arg_min(source_medium, (event_ts, event_id)) FILTER (WHERE source_medium IS NOT NULL) AS source_medium,
       (arg_min({'c': campaign}, (event_ts, event_id)) FILTER (WHERE source_medium IS NOT NULL)).c AS campaign,
       {channel:arg_min(source_medium, (event_ts, event_id)) FILTER (WHERE source_medium IS NOT NULL)} AS channel_group,
       min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS events,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase') AS purchases,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue
FROM e
GROUP BY user_pseudo_id, session_id
