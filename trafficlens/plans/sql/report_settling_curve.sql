WITH c AS (SELECT fetch_id, property_id FROM {report_run_coverage} r WHERE status = 'complete'),
report_pages AS (SELECT * FROM report_archive SEMI JOIN c USING (fetch_id, property_id)),
r AS (SELECT fetch_id, property_id, max(fetched_at) AS fetched_at FROM report_pages GROUP BY ALL),
n AS (SELECT property_id, arg_max(fetch_id, (fetched_at, fetch_id)) AS newest FROM r GROUP BY property_id),
b AS (
  SELECT fetch_id, CAST(min(fetched_at) AS DATE) AS began
  FROM report_archive SEMI JOIN analytics_properties USING (property_id) GROUP BY fetch_id
), d AS (
  SELECT f.fetch_id, p.property_id, f.report_date, sum({parse_int:f.sessions}) AS s, sum(coalesce({parse_int:f.transactions}, 0)) AS t,
         sum(CASE WHEN isfinite({parse_float:f.revenue}) THEN CAST({parse_float:f.revenue} AS DECIMAL(28, 6)) ELSE 0 END) AS v
  FROM {page_dashboard_rows} f JOIN analytics_properties p USING (point_of_sale) GROUP BY ALL
), k AS (
  SELECT r.fetch_id, r.property_id, x.report_date
  FROM r JOIN n USING (property_id) JOIN d x ON x.property_id = r.property_id AND x.fetch_id IN (r.fetch_id, n.newest)
  WHERE r.fetch_id <> n.newest GROUP BY ALL
), q AS (
  SELECT k.property_id, date_diff('day', try_cast(k.report_date AS DATE), b.began) AS age_days,
         coalesce(o.s, 0) AS s, coalesce(o.t, 0) AS t, coalesce(o.v, 0) AS v,
         coalesce(l.s, 0) AS ls, coalesce(l.t, 0) AS lt, coalesce(l.v, 0) AS lv
  FROM k JOIN n USING (property_id) JOIN b USING (fetch_id)
  LEFT JOIN d o ON o.fetch_id = k.fetch_id AND o.property_id = k.property_id AND o.report_date = k.report_date
  LEFT JOIN d l ON l.fetch_id = n.newest AND l.property_id = k.property_id AND l.report_date = k.report_date
  WHERE regexp_full_match(k.report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(k.report_date AS DATE) IS NOT NULL
)
SELECT q.property_id, CAST(age_days AS INT) AS age_days, any_value(p.point_of_sale) AS point_of_sale, count(*) AS compared,
       count(*) FILTER (WHERE s = ls AND t = lt AND v = lv) AS unchanged,
       CAST(sum(s) AS DOUBLE) / nullif(CAST(sum(ls) AS DOUBLE), 0) AS sessions_share,
       CAST(sum(t) AS DOUBLE) / nullif(CAST(sum(lt) AS DOUBLE), 0) AS transactions_share,
       CAST(sum(v) AS DOUBLE) / nullif(CAST(sum(lv) AS DOUBLE), 0) AS revenue_share
FROM q JOIN analytics_properties p USING (property_id)
WHERE age_days >= 1 GROUP BY q.property_id, age_days
