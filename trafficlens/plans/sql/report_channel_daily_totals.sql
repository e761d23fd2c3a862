SELECT point_of_sale, report_date, channel_group,
       CAST(coalesce(sum({parse_int:sessions}), 0) AS BIGINT) AS sessions,
       CAST(coalesce(sum(coalesce({parse_int:transactions}, 0)), 0) AS BIGINT) AS transactions,
       CAST(coalesce(sum(CASE WHEN isnan({parse_float:revenue}) THEN 0 ELSE {parse_float:revenue} END), 0) AS DOUBLE) AS revenue
FROM {dashboard_export_from_pages} d
GROUP BY ALL
