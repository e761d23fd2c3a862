CASE WHEN regexp_matches({arg}, '^\s*[+-]?[0-9]+\s*$')
     THEN try_cast(regexp_extract({arg}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END
