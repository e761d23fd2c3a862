WITH run AS (SELECT began_at FROM {archived_runs} r ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
SELECT point_of_sale, report_date, source_medium, campaign, sessions, transactions, revenue, channel_group, 'report' AS origin
FROM {publish_checked_export} p
UNION ALL
SELECT point_of_sale, report_date, source_medium, campaign, CAST(sessions AS VARCHAR), CAST(transactions AS VARCHAR),
       CAST(revenue AS VARCHAR), channel_group, 'events'
FROM {dashboard_export_from_events} e
WHERE report_date >= coalesce((SELECT strftime(began_at, '%Y-%m-%d') FROM run), '2025-01-01')
