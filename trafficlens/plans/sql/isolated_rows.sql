WITH k AS (
  SELECT *, n_metrics >= 3 AND {valid:x} AS is_valid FROM {page_rows} r WHERE kept
), d AS (
  SELECT fetch_id, property_id, min((page_offset, position)) AS first_defect
  FROM k WHERE is_valid AND (n_dims < 3 OR raw_date IS NULL)
  GROUP BY fetch_id, property_id
)
SELECT k.* FROM k LEFT JOIN d USING (fetch_id, property_id)
WHERE d.first_defect IS NULL OR (k.page_offset, k.position) < d.first_defect
