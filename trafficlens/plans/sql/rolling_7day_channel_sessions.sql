SELECT a.point_of_sale, a.report_date, a.channel_group,
       CAST(sum(b.sessions) AS BIGINT) AS sessions_7d,
       CAST(sum(b.revenue) AS DECIMAL(38, 2)) AS revenue_7d,
       CAST(count(*) AS INT) AS days_present
FROM (SELECT *, try_strptime(report_date, '%Y-%m-%d')::DATE AS d FROM {channel_daily_totals} t) a
JOIN (SELECT *, try_strptime(report_date, '%Y-%m-%d')::DATE AS d FROM {channel_daily_totals} t) b
  ON a.point_of_sale = b.point_of_sale AND a.channel_group = b.channel_group
 AND b.d BETWEEN a.d - 6 AND a.d
WHERE a.d IS NOT NULL
GROUP BY a.point_of_sale, a.report_date, a.channel_group
