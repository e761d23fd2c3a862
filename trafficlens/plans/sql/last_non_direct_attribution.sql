SELECT property_id, month, last_non_direct_channel AS channel_group, count(*) AS transactions,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
FROM {credited_transactions} t GROUP BY ALL
