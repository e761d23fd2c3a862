WITH w AS (
  SELECT point_of_sale, channel_group, date_trunc('week', d)::DATE AS wk,
         CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
  FROM (SELECT *, try_strptime(report_date, '%Y-%m-%d')::DATE AS d FROM {channel_daily_totals} t) x
  WHERE d IS NOT NULL
  GROUP BY ALL
)
SELECT a.point_of_sale, a.channel_group, strftime(a.wk, '%Y-%m-%d') AS week_start, a.sessions, a.revenue,
       coalesce(b.sessions, 0) AS prev_sessions, CAST(coalesce(b.revenue, 0) AS DECIMAL(38, 2)) AS prev_revenue,
       CASE WHEN coalesce(b.sessions, 0) <> 0 THEN (a.sessions - b.sessions) / b.sessions END AS sessions_change
FROM w a LEFT JOIN w b
  ON a.point_of_sale = b.point_of_sale AND a.channel_group = b.channel_group AND b.wk = a.wk - 7
