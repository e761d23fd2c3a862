SELECT user_pseudo_id, arg_min(session_id, (start_ts, session_id)) AS first_session_id,
       min(start_ts) AS first_start_ts,
       arg_min(property_id, (start_ts, session_id)) AS first_property_id,
       arg_min(channel_group, (start_ts, session_id)) AS first_channel
FROM {session_facts} s GROUP BY user_pseudo_id
