coalesce({parse_int:sessions} IS NOT NULL AND {parse_float:revenue} IS NOT NULL
  AND (({parse_float:revenue} > 0 AND NOT isnan({parse_float:revenue})) OR {parse_int:sessions} > 0), false)
