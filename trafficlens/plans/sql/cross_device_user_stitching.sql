WITH RECURSIVE edges AS (
  SELECT DISTINCT user_pseudo_id AS c, user_id AS u FROM traffic_events WHERE user_id IS NOT NULL
), reach(c1, c2) AS (
  SELECT c, c FROM edges
  UNION
  SELECT r.c1, e2.c FROM reach r JOIN edges e1 ON e1.c = r.c2 JOIN edges e2 ON e2.u = e1.u
), comp AS (
  SELECT c1 AS user_pseudo_id, min(c2 COLLATE C) AS person_id FROM reach GROUP BY c1
)
SELECT comp.user_pseudo_id, comp.person_id,
       (SELECT count(*) FROM comp c2 WHERE c2.person_id = comp.person_id) AS component_size,
       (SELECT count(DISTINCT e.u) FROM edges e JOIN comp c3 ON c3.user_pseudo_id = e.c
         WHERE c3.person_id = comp.person_id) AS customer_ids
FROM comp
