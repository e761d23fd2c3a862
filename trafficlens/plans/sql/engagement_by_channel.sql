SELECT property_id, strftime(start_ts, '%Y-%m') AS month, channel_group,
       count(*) AS sessions, count(*) FILTER (WHERE events = 1) AS bounced,
       count(*) FILTER (WHERE events = 1) / count(*) AS bounce_rate,
       avg(events) AS events_per_session,
       avg(date_diff('microsecond', start_ts, end_ts)) / 1e6 AS avg_duration_s
FROM {session_facts} s GROUP BY ALL
