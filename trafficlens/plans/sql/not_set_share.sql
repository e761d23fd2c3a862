SELECT point_of_sale, report_date,
       CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(coalesce(sum(sessions) FILTER (WHERE channel_group = 'Not Set'), 0) AS BIGINT) AS not_set_source_sessions,
       CAST(coalesce(sum(sessions) FILTER (WHERE campaign = '(not set)'), 0) AS BIGINT) AS not_set_campaign_sessions,
       CASE WHEN sum(sessions) <> 0 THEN coalesce(sum(sessions) FILTER (WHERE channel_group = 'Not Set'), 0) / sum(sessions) END AS not_set_source_share,
       CASE WHEN sum(sessions) <> 0 THEN coalesce(sum(sessions) FILTER (WHERE campaign = '(not set)'), 0) / sum(sessions) END AS not_set_campaign_share
FROM {dashboard_export_from_events} d
GROUP BY ALL
