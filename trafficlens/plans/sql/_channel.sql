CASE
  WHEN lower(replace(coalesce(nullif({arg}, ''), '(not set)'), 'İ', 'i̇')) IN ('(not set)', '', 'none') THEN 'Not Set'
  WHEN contains(lower(replace(coalesce(nullif({arg}, ''), '(not set)'), 'İ', 'i̇')), '(direct) / (none)') THEN 'Direct'
  WHEN contains(lower(replace(coalesce(nullif({arg}, ''), '(not set)'), 'İ', 'i̇')), 'insider')
   AND contains(lower(replace(coalesce(nullif({arg}, ''), '(not set)'), 'İ', 'i̇')), 'insite') THEN 'Organic'
  WHEN regexp_matches(lower(replace(coalesce(nullif({arg}, ''), '(not set)'), 'İ', 'i̇')), 'insider|pushnews|firebase') THEN 'CRM'
  WHEN regexp_matches(lower(replace(coalesce(nullif({arg}, ''), '(not set)'), 'İ', 'i̇')), 'insite|emkt|whatsapp') THEN 'Others'
  WHEN regexp_matches(lower(replace(coalesce(nullif({arg}, ''), '(not set)'), 'İ', 'i̇')), 'cpc|display|paid') THEN 'Paid'
  WHEN contains(lower(replace(coalesce(nullif({arg}, ''), '(not set)'), 'İ', 'i̇')), 'organic') THEN 'Organic'
  WHEN contains(lower(replace(coalesce(nullif({arg}, ''), '(not set)'), 'İ', 'i̇')), 'referral') THEN 'Referral'
  WHEN contains(lower(replace(coalesce(nullif({arg}, ''), '(not set)'), 'İ', 'i̇')), 'blog') THEN 'Blog'
  ELSE 'Others'
END
