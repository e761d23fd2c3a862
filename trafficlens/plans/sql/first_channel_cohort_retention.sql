WITH f AS {first_sessions},
a AS (
  SELECT f.first_property_id AS property_id, strftime(f.first_start_ts, '%Y-%m') AS cohort_month, f.first_channel,
         CAST(date_diff('month', date_trunc('month', f.first_start_ts), date_trunc('month', s.start_ts)) AS INT) AS months_after,
         s.user_pseudo_id
  FROM {session_facts} s JOIN f USING (user_pseudo_id)
), c AS (
  SELECT first_property_id AS property_id, strftime(first_start_ts, '%Y-%m') AS cohort_month, first_channel, count(*) AS cohort_users
  FROM f GROUP BY ALL
)
SELECT a.property_id, a.cohort_month, a.first_channel, a.months_after, count(DISTINCT a.user_pseudo_id) AS active_users,
       any_value(c.cohort_users) AS cohort_users
FROM a JOIN c USING (property_id, cohort_month, first_channel)
WHERE a.months_after >= 0
GROUP BY a.property_id, a.cohort_month, a.first_channel, a.months_after
