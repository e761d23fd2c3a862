CASE
  WHEN NOT regexp_matches({arg}, '^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$') THEN NULL
  WHEN regexp_matches(lower({arg}), '^\s*[+-]?nan\s*$') THEN 'nan'::DOUBLE
  WHEN regexp_matches(lower({arg}), '^\s*-(inf|infinity)\s*$') THEN '-inf'::DOUBLE
  WHEN regexp_matches(lower({arg}), '^\s*\+?(inf|infinity)\s*$') THEN 'inf'::DOUBLE
  ELSE try_cast(regexp_extract({arg}, '^\s*([+-]?[0-9.eE+-]+)\s*$', 1) AS DOUBLE)
END
