WITH e AS (SELECT DISTINCT t.*, k.person_id FROM traffic_events t JOIN {client_persons} k USING (user_pseudo_id)),
b AS (SELECT person_id, max(event_ts) AS bought_at FROM e WHERE event_name = 'purchase' GROUP BY person_id),
u AS (SELECT person_id, list_sort(list(DISTINCT user_id)) AS ids FROM e WHERE user_id IS NOT NULL GROUP BY person_id)
SELECT e.person_id, min(event_ts) AS opened_at, max(event_ts) AS last_cart_at, count(*) AS cart_events,
       bool_or(event_name = 'begin_checkout') AS reached_checkout, coalesce(any_value(u.ids), []) AS customer_ids
FROM e LEFT JOIN b USING (person_id) LEFT JOIN u USING (person_id)
WHERE event_name IN ('add_to_cart', 'begin_checkout') AND (bought_at IS NULL OR event_ts > bought_at)
GROUP BY e.person_id
