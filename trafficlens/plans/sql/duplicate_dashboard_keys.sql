SELECT point_of_sale, report_date, source_medium, campaign,
       count(*) AS n_rows, CAST(sum({parse_int:sessions}) AS BIGINT) AS sessions_total
FROM {dashboard_export_from_pages} d
GROUP BY ALL
HAVING count(*) > 1
