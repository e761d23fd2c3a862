SELECT property_id, strftime(start_ts, '%Y-%m-%d') AS day, channel_group,
       count(DISTINCT user_pseudo_id) AS users, count(*) AS sessions
FROM {session_facts} s GROUP BY ALL
