WITH h AS (SELECT *, {parse_float:revenue} AS x FROM {dashboard_fetch_history} f),
per AS (
  SELECT fetch_id, point_of_sale, report_date,
         CAST(coalesce(sum({parse_int:sessions}), 0) AS BIGINT) AS sessions,
         CAST(coalesce(sum(CASE WHEN isnan(x) THEN 0 WHEN isinf(x) THEN NULL ELSE x END), 0) AS DOUBLE) AS revenue
  FROM h GROUP BY ALL
), rt AS (
  SELECT r.fetch_id, p.point_of_sale, max(r.fetched_at) AS fetched_at
  FROM report_pages r JOIN analytics_properties p USING (property_id) GROUP BY ALL
), runs AS (
  SELECT rt.* FROM rt JOIN (SELECT DISTINCT fetch_id, point_of_sale FROM per) k USING (fetch_id, point_of_sale)
), prev AS (
  SELECT fetch_id, point_of_sale,
         lag(fetch_id) OVER (PARTITION BY point_of_sale ORDER BY fetched_at, fetch_id) AS prev_fetch_id
  FROM runs
)
SELECT c.fetch_id, c.point_of_sale, c.report_date, pr.prev_fetch_id, c.sessions, p.sessions AS prev_sessions,
       c.sessions - p.sessions AS sessions_delta, c.revenue, p.revenue AS prev_revenue, c.revenue - p.revenue AS revenue_delta
FROM per c
JOIN prev pr ON pr.fetch_id = c.fetch_id AND pr.point_of_sale = c.point_of_sale
JOIN per p ON p.fetch_id = pr.prev_fetch_id AND p.point_of_sale = c.point_of_sale AND p.report_date = c.report_date
