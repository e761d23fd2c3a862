WITH d AS {dashboard_export_from_events}
SELECT point_of_sale, source_medium, channel_group,
       CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue,
       CASE WHEN max(t.total) <> 0 THEN sum(sessions) / max(t.total) END AS share_of_sessions
FROM d JOIN (SELECT point_of_sale, sum(sessions) AS total FROM d GROUP BY 1) t USING (point_of_sale)
GROUP BY point_of_sale, source_medium, channel_group
