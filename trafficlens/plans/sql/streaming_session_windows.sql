WITH e AS (
  SELECT DISTINCT * FROM traffic_events WHERE date_diff('microsecond', event_ts, received_at) <= 259200000000
), g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                   OR date_diff('microsecond', lag(event_ts) OVER w, event_ts) > 1800000000 THEN 1 ELSE 0 END AS st
  FROM e WINDOW w AS (PARTITION BY property_id, user_pseudo_id ORDER BY event_ts, event_id)
), n AS (
  SELECT *, sum(st) OVER (PARTITION BY property_id, user_pseudo_id ORDER BY event_ts, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wn
  FROM g
)
SELECT property_id, user_pseudo_id, min(event_ts) AS window_start, max(event_ts) AS window_end,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'page_view') AS page_views
FROM n GROUP BY property_id, user_pseudo_id, wn
