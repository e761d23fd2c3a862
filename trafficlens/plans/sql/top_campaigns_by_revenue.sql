WITH c AS (
  SELECT point_of_sale, substr(report_date, 1, 7) AS month, campaign,
         CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue, CAST(sum(sessions) AS BIGINT) AS sessions
  FROM {dashboard_export_from_events} d GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY point_of_sale, month
                                    ORDER BY revenue DESC, sessions DESC, campaign COLLATE C ASC) AS INT) AS rank
  FROM c
)
SELECT point_of_sale, month, rank, campaign, revenue, sessions FROM r WHERE rank <= 10
