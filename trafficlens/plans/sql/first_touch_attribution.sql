SELECT t.property_id, t.month, f.first_channel AS channel_group, count(*) AS transactions,
       CAST(sum(t.revenue) AS DECIMAL(38, 2)) AS revenue
FROM {credited_transactions} t JOIN {first_sessions} f USING (user_pseudo_id)
GROUP BY ALL
