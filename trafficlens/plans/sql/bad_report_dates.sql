SELECT fetch_id, point_of_sale, report_date, count(*) AS n_rows, min(sessions COLLATE C) AS sessions_text
FROM {dashboard_fetch_history} h
WHERE NOT coalesce(regexp_matches(report_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   AND strftime(try_strptime(report_date, '%Y-%m-%d'), '%Y-%m-%d') = report_date, false)
GROUP BY ALL
