SELECT point_of_sale, campaign, report_date,
       CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
FROM {dashboard_export_from_events} d
GROUP BY ALL
