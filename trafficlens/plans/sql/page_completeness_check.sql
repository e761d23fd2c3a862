SELECT fetch_id, property_id,
       count(*) AS pages_saved,
       count(*) FILTER (WHERE kept) AS pages_kept,
       CAST(coalesce(sum(n_rows) FILTER (WHERE kept), 0) AS BIGINT) AS rows_kept,
       count(*) FILTER (WHERE failed) AS failed_pages,
       bool_or(NOT reached) AS gap,
       max(row_count) FILTER (WHERE NOT failed) AS expected_rows,
       coalesce(count(*) FILTER (WHERE failed) = 0 AND NOT bool_or(NOT reached)
                AND coalesce(sum(n_rows) FILTER (WHERE kept), 0) = max(row_count) FILTER (WHERE NOT failed), false) AS complete
FROM {page_walk} w
GROUP BY fetch_id, property_id
