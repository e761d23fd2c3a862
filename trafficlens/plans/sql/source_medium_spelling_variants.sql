WITH e AS (
  SELECT DISTINCT event_id, source_medium, user_pseudo_id, session_id FROM traffic_events
  WHERE source_medium IS NOT NULL AND source_medium <> ''
), n AS (
  SELECT *, lower(replace(regexp_replace(source_medium, '^\s+|\s+$', '', 'g'), 'İ', 'i̇')) AS norm FROM e
), v AS (
  SELECT norm, count(DISTINCT source_medium) AS variants FROM n GROUP BY norm HAVING count(DISTINCT source_medium) >= 2
)
SELECT n.norm, n.source_medium, count(*) AS events,
       count(DISTINCT CASE WHEN session_id IS NOT NULL THEN {'u': user_pseudo_id, 's': session_id} END) AS sessions,
       any_value(v.variants) AS variants
FROM n JOIN v USING (norm)
GROUP BY n.norm, n.source_medium
