SELECT point_of_sale, report_date, channel_group,
       CAST(sum(revenue) OVER w AS DECIMAL(38, 2)) AS revenue_to_date,
       CAST(sum(transactions) OVER w AS BIGINT) AS transactions_to_date
FROM {channel_daily_totals} t
WINDOW w AS (PARTITION BY point_of_sale, channel_group ORDER BY report_date COLLATE C
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
