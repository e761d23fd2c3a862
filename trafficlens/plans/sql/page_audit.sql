SELECT fetch_id, property_id, page_offset, page_limit, CAST(n_rows AS BIGINT) AS n_rows, failed, kept
FROM {page_walk} w
