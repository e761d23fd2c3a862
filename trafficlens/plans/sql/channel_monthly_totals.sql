SELECT point_of_sale, substr(report_date, 1, 7) AS month, channel_group,
       CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue,
       CASE WHEN sum(sessions) <> 0 THEN sum(transactions) / sum(sessions) END AS conversion_rate
FROM {dashboard_export_from_events} d
GROUP BY ALL
