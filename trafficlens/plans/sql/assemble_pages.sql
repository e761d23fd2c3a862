SELECT fetch_id, property_id, page_offset, CAST(n_rows AS BIGINT) AS n_rows
FROM {page_walk} w
WHERE kept
