SELECT c.user_pseudo_id, coalesce(k.person_id, c.user_pseudo_id) AS person_id
FROM (SELECT DISTINCT user_pseudo_id FROM traffic_events) c
LEFT JOIN {cross_device_user_stitching} k ON k.user_pseudo_id = c.user_pseudo_id
