WITH d AS (
  SELECT *, lower(replace(source_medium, 'İ', 'i̇')) AS l FROM {dashboard_export_from_events} x
), r AS (
  SELECT *, CAST(CASE
    WHEN l IN ('(not set)', '', 'none') THEN 1
    WHEN contains(l, '(direct) / (none)') THEN 2
    WHEN contains(l, 'insider') AND contains(l, 'insite') THEN 3
    WHEN regexp_matches(l, 'insider|pushnews|firebase') THEN 4
    WHEN regexp_matches(l, 'insite|emkt|whatsapp') THEN 5
    WHEN regexp_matches(l, 'cpc|display|paid') THEN 6
    WHEN contains(l, 'organic') THEN 7
    WHEN contains(l, 'referral') THEN 8
    WHEN contains(l, 'blog') THEN 9
    ELSE 10 END AS INT) AS rule
  FROM d
)
SELECT point_of_sale, rule, any_value(channel_group) AS channel_group, count(*) AS rows,
       CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue,
       count(DISTINCT source_medium) AS distinct_sources
FROM r GROUP BY point_of_sale, rule
