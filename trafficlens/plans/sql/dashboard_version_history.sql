WITH runs AS (
  SELECT fetch_id, row_number() OVER o AS nth, lead(fetch_id) OVER o AS next_id
  FROM {archived_runs} r WINDOW o AS (ORDER BY fetched_at, fetch_id)
), report_pages AS (SELECT * FROM report_archive WHERE fetch_id IN (SELECT fetch_id FROM runs)),
f AS (
  SELECT runs.nth, runs.next_id, d.fetch_id, point_of_sale, report_date, source_medium, campaign, channel_group,
         CAST(sum({parse_int:sessions}) AS BIGINT) AS sessions,
         CAST(sum(coalesce({parse_int:transactions}, 0)) AS BIGINT) AS transactions,
         CAST(sum(CASE WHEN isfinite({parse_float:revenue}) THEN CAST({parse_float:revenue} AS DECIMAL(28, 6)) ELSE 0 END) AS DECIMAL(38, 6)) AS revenue
  FROM {page_dashboard_rows} d JOIN runs USING (fetch_id) GROUP BY ALL
), c AS (
  SELECT *, nth - row_number() OVER (PARTITION BY point_of_sale, report_date, source_medium, campaign, sessions, transactions,
                                     revenue ORDER BY nth) AS stretch FROM f
)
SELECT point_of_sale, report_date, source_medium, campaign, channel_group, sessions, transactions, revenue,
       arg_min(fetch_id, nth) AS valid_from, (arg_max({'r': next_id}, nth)).r AS valid_to
FROM c GROUP BY point_of_sale, report_date, source_medium, campaign, channel_group, sessions, transactions, revenue, stretch
