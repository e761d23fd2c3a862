WITH report_pages AS (SELECT * FROM report_archive SEMI JOIN analytics_properties USING (property_id)),
kept AS (SELECT fetch_id, property_id, count(*) AS n FROM {isolated_rows} i GROUP BY ALL),
c AS (
  SELECT f.fetch_id, p.property_id, p.point_of_sale, coalesce(q.pages_saved, 0) AS pages_saved,
         coalesce(q.rows_kept, 0) AS rows_kept, q.expected_rows, coalesce(q.rows_kept, 0) - coalesce(k.n, 0) AS rows_dropped,
         CASE WHEN q.pages_saved IS NULL THEN 'missing' WHEN q.pages_kept = 0 THEN 'failed'
              WHEN q.complete AND q.rows_kept = coalesce(k.n, 0) THEN 'complete' ELSE 'partial' END AS status
  FROM (SELECT DISTINCT fetch_id FROM report_archive) f CROSS JOIN analytics_properties p
  LEFT JOIN {page_completeness_check} q ON q.fetch_id = f.fetch_id AND q.property_id = p.property_id
  LEFT JOIN kept k ON k.fetch_id = f.fetch_id AND k.property_id = p.property_id
)
SELECT fetch_id, property_id, point_of_sale, status, pages_saved, rows_kept, expected_rows, rows_dropped,
       bool_and(status = 'complete') OVER (PARTITION BY fetch_id) AS publishable
FROM c
