WITH s AS (SELECT s.*, k.person_id FROM {session_facts} s JOIN {client_persons} k USING (user_pseudo_id)),
f AS (
  SELECT person_id, date_trunc('month', min(start_ts)) AS began,
         arg_min(channel_group, (start_ts, user_pseudo_id, session_id)) AS first_channel
  FROM s GROUP BY person_id
), x AS (
  SELECT f.person_id, f.began, f.first_channel, o.net_revenue, date_diff('month', f.began, s.start_ts) AS m
  FROM {order_facts} o JOIN s ON s.user_pseudo_id = o.user_pseudo_id AND s.session_id = o.session_id
  JOIN f ON f.person_id = s.person_id
), g AS (
  SELECT began, first_channel, count(*) AS persons,
         unnest(range(0, date_diff('month', began, (SELECT max(start_ts) FROM s)) + 1)) AS m
  FROM f GROUP BY began, first_channel
)
SELECT strftime(g.began, '%Y-%m') AS cohort_month, g.first_channel, CAST(g.m AS INT) AS months_after, g.persons,
       count(DISTINCT x.person_id) AS buyers, count(x.person_id) AS transactions,
       CAST(coalesce(sum(x.net_revenue), 0) AS DECIMAL(38, 2)) AS revenue,
       CAST(coalesce(sum(x.net_revenue), 0) AS DOUBLE) / g.persons AS revenue_per_person
FROM g LEFT JOIN x ON x.began = g.began AND x.first_channel = g.first_channel AND x.m <= g.m
GROUP BY g.began, g.first_channel, g.m, g.persons
