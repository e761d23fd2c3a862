WITH j AS (
  SELECT fetch_id, property_id, page_offset, kept, fetched_at,
         json_transform(payload, '{"rows": [{"dimension_values": [{"value": "VARCHAR"}], "metric_values": [{"value": "VARCHAR"}]}]}') AS doc
  FROM {page_walk} w
  WHERE NOT failed
), u AS (
  SELECT fetch_id, property_id, page_offset, kept, fetched_at,
         unnest(doc.rows) AS r, generate_subscripts(doc.rows, 1) - 1 AS position
  FROM j
)
SELECT fetch_id, property_id, page_offset, CAST(position AS INT) AS position,
       CAST(coalesce(len(r.dimension_values), 0) AS INT) AS n_dims,
       r.dimension_values[1].value AS raw_date,
       r.dimension_values[2].value AS source_medium,
       r.dimension_values[3].value AS campaign,
       r.metric_values[1].value AS sessions,
       r.metric_values[2].value AS transactions,
       r.metric_values[3].value AS revenue,
       CAST(coalesce(len(r.metric_values), 0) AS INT) AS n_metrics,
       kept, fetched_at
FROM u
