SELECT point_of_sale, campaign,
       CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue,
       CASE WHEN sum(sessions) <> 0 THEN sum(transactions) / sum(sessions) END AS conversion_rate,
       CASE WHEN sum(sessions) <> 0 THEN CAST(sum(revenue) AS DOUBLE) / sum(sessions) END AS revenue_per_session,
       count(DISTINCT report_date) AS days
FROM {dashboard_export_from_events} d
GROUP BY ALL
