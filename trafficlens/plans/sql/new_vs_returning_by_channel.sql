SELECT s.property_id, strftime(s.start_ts, '%Y-%m') AS month, s.channel_group,
       CASE WHEN s.session_id = f.first_session_id THEN 'new' ELSE 'returning' END AS user_type,
       count(*) AS sessions, CAST(sum(s.purchases) AS BIGINT) AS purchases, CAST(sum(s.revenue) AS DECIMAL(38, 2)) AS revenue
FROM {session_facts} s JOIN {first_sessions} f USING (user_pseudo_id)
GROUP BY ALL
