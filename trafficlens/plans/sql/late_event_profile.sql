WITH e AS (SELECT DISTINCT event_id, property_id, event_ts, received_at FROM traffic_events),
d AS (SELECT *, date_diff('microsecond', event_ts, received_at) AS us FROM e)
SELECT property_id, strftime(event_ts, '%Y-%m-%d') AS event_date, count(*) AS events,
       count(*) FILTER (WHERE us < 0) AS negative,
       count(*) FILTER (WHERE us >= 0 AND us <= 3600000000) AS within_1h,
       count(*) FILTER (WHERE us > 3600000000 AND us <= 86400000000) AS within_1d,
       count(*) FILTER (WHERE us > 86400000000 AND us <= 259200000000) AS within_3d,
       count(*) FILTER (WHERE us > 259200000000) AS later,
       max(us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY ALL
