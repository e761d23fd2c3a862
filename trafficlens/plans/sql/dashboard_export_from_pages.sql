SELECT point_of_sale, report_date, source_medium, campaign, sessions, transactions, revenue, channel_group
FROM {page_dashboard_rows} d
WHERE fetch_id = (SELECT arg_max(fetch_id, (fetched_at, fetch_id)) FROM report_pages)
