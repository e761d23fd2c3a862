WITH w AS {page_walk},
f AS (SELECT fetch_id, property_id, page_limit AS L FROM w WHERE page_offset = 0),
d AS (
  SELECT w.fetch_id, w.property_id
  FROM w LEFT JOIN f USING (fetch_id, property_id)
  GROUP BY w.fetch_id, w.property_id
  HAVING bool_or(reached AND failed) OR coalesce(bool_or(kept AND n_rows < f.L), false)
      OR max(page_offset) > count(*) FILTER (WHERE kept) * coalesce(max(f.L), 0)
)
SELECT h.fetch_id, h.point_of_sale, h.report_date, h.source_medium, h.campaign, h.sessions, h.transactions,
       h.revenue, h.channel_group
FROM {page_dashboard_rows} h
JOIN analytics_properties p ON p.point_of_sale = h.point_of_sale
JOIN d ON d.fetch_id = h.fetch_id AND d.property_id = p.property_id
