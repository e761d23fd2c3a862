SELECT point_of_sale, report_date, channel_group,
       CASE WHEN sum(sessions) OVER w <> 0 THEN sessions / sum(sessions) OVER w END AS session_share,
       CASE WHEN sum(revenue) OVER w <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER w AS DOUBLE) END AS revenue_share
FROM {channel_daily_totals} t
WINDOW w AS (PARTITION BY point_of_sale, report_date)
