WITH e AS (
  SELECT DISTINCT event_id, property_id, {fill:source_medium} AS source_medium FROM traffic_events
), c AS (
  SELECT property_id, source_medium, count(*) AS events_approx FROM e GROUP BY ALL
), t AS (
  SELECT property_id, sum(events_approx) AS total FROM c GROUP BY ALL
)
SELECT c.property_id, c.source_medium, c.events_approx
FROM c JOIN t USING (property_id)
WHERE c.events_approx > t.total * 0.01
