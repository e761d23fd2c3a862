SELECT s.property_id, coalesce(regexp_extract(l.landing_location, '^([^?#]*)', 1), '(not set)') AS landing_page,
       s.channel_group, count(*) AS sessions, CAST(sum(s.purchases) AS BIGINT) AS purchases,
       CAST(sum(s.revenue) AS DECIMAL(38, 2)) AS revenue
FROM {session_facts} s JOIN {session_landing} l USING (user_pseudo_id, session_id)
GROUP BY ALL
