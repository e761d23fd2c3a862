SELECT fetch_id, property_id, page_offset, position, sessions, transactions, revenue,
       CASE WHEN n_metrics < 3 THEN 'missing_metric'
            WHEN {parse_int:sessions} IS NULL THEN 'bad_sessions'
            WHEN {parse_float:revenue} IS NULL THEN 'bad_revenue'
            ELSE 'inactive' END AS reason
FROM {page_rows} r
WHERE NOT (n_metrics >= 3 AND {valid:x})
