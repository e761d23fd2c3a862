SELECT fetch_id, property_id, page_offset, position, n_dims, raw_date, source_medium, campaign,
       sessions, transactions, revenue
FROM {page_rows} r
WHERE n_metrics >= 3 AND {valid:x}
