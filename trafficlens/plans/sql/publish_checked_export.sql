WITH run AS (SELECT fetch_id FROM {archived_runs} r ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1),
report_pages AS (SELECT * FROM report_archive WHERE fetch_id = (SELECT fetch_id FROM run))
SELECT fetch_id, CAST(row_number() OVER (ORDER BY property_order, page_offset, position) AS BIGINT) AS line_number,
       point_of_sale, report_date, source_medium, campaign, sessions, transactions, revenue, channel_group
FROM {page_dashboard_rows} d
