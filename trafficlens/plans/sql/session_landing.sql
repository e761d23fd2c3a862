SELECT user_pseudo_id, session_id,
       (arg_min({'p': page_location}, (event_ts, event_id)) FILTER (WHERE page_location IS NOT NULL)).p AS landing_location
FROM traffic_events WHERE session_id IS NOT NULL GROUP BY ALL
