SELECT source_medium,
       CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM (SELECT r.* REPLACE ({fill:r.source_medium} AS source_medium) FROM {traffic_report} r) t
WHERE lower(replace(source_medium, 'İ', 'i̇')) NOT IN ('(not set)', '', 'none')
  AND NOT regexp_matches(lower(replace(source_medium, 'İ', 'i̇')),
        '\(direct\) / \(none\)|insider|pushnews|firebase|insite|emkt|whatsapp|cpc|display|paid|organic|referral|blog')
GROUP BY source_medium
