WITH pp AS (
  SELECT DISTINCT fetch_id, property_id, page_offset, page_limit, fetched_at, payload FROM report_pages
), pm AS (
  SELECT *,
    CASE WHEN payload IS NULL OR trim(payload) = '' OR NOT json_valid(payload) THEN true
         WHEN json_type(payload::JSON) <> 'OBJECT' THEN true
         WHEN json_extract_string(payload, '$.error') IS NOT NULL THEN true
         ELSE false END AS failed
  FROM pp
), pn AS (
  SELECT *,
    CASE WHEN failed THEN 0 ELSE coalesce(json_array_length(payload, '$.rows'), 0) END AS n_rows,
    CASE WHEN failed THEN NULL ELSE try_cast(json_extract_string(payload, '$.row_count') AS BIGINT) END AS row_count
  FROM pm
), g AS (
  SELECT pn.*, f.L,
         coalesce(f.L > 0 AND pn.page_offset >= 0 AND pn.page_offset % f.L = 0, false) AS on_grid
  FROM pn LEFT JOIN (SELECT fetch_id, property_id, page_limit AS L FROM pn WHERE page_offset = 0) f
    USING (fetch_id, property_id)
), w AS (
  SELECT *,
    row_number() OVER (PARTITION BY fetch_id, property_id, on_grid ORDER BY page_offset) - 1 AS rn,
    coalesce(max(CAST(failed AS INT)) OVER (PARTITION BY fetch_id, property_id, on_grid ORDER BY page_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failed_before,
    coalesce(max(CAST(n_rows < L AS INT)) OVER (PARTITION BY fetch_id, property_id, on_grid ORDER BY page_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS short_before
  FROM g
)
SELECT fetch_id, property_id, page_offset, page_limit, fetched_at, payload, failed, n_rows, row_count,
       coalesce(on_grid AND page_offset // L = rn AND failed_before = 0 AND short_before = 0, false) AS reached,
       coalesce(on_grid AND page_offset // L = rn AND failed_before = 0 AND short_before = 0, false) AND NOT failed AS kept
FROM w
