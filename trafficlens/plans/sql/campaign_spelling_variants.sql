WITH e AS (
  SELECT DISTINCT event_id, campaign, user_pseudo_id, session_id FROM traffic_events
  WHERE campaign IS NOT NULL AND campaign <> ''
), n AS (
  SELECT *, lower(replace(regexp_replace(campaign, '^\s+|\s+$', '', 'g'), 'İ', 'i̇')) AS norm FROM e
), v AS (
  SELECT norm, count(DISTINCT campaign) AS variants FROM n GROUP BY norm HAVING count(DISTINCT campaign) >= 2
)
SELECT n.norm, n.campaign, count(*) AS events,
       count(DISTINCT CASE WHEN session_id IS NOT NULL THEN {'u': user_pseudo_id, 's': session_id} END) AS sessions,
       any_value(v.variants) AS variants
FROM n JOIN v USING (norm)
GROUP BY n.norm, n.campaign
