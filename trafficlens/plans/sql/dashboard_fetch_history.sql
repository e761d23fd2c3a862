SELECT fetch_id, point_of_sale, report_date, source_medium, campaign, sessions, transactions, revenue, channel_group
FROM {page_dashboard_rows} d
