WITH s AS {session_facts},
l AS {session_landing},
u AS (
  SELECT s.user_pseudo_id, s.session_id, s.source_medium, l.landing_location AS loc,
         url_decode(replace(regexp_extract(split_part(split_part(l.landing_location, '#', 1), '?', 2),
                    '(^|&)utm_source=([^&]*)', 2), '+', ' ')) AS src,
         CASE WHEN regexp_matches(split_part(split_part(l.landing_location, '#', 1), '?', 2), '(^|&)utm_medium(=|&|$)')
              THEN url_decode(replace(regexp_extract(split_part(split_part(l.landing_location, '#', 1), '?', 2),
                    '(^|&)utm_medium=([^&]*)', 2), '+', ' ')) END AS med
  FROM s JOIN l USING (user_pseudo_id, session_id)
  WHERE regexp_matches(split_part(split_part(l.landing_location, '#', 1), '?', 2), '(^|&)utm_source(=|&|$)')
)
SELECT user_pseudo_id, session_id, source_medium, src || ' / ' || coalesce(med, '(none)') AS url_source_medium
FROM u
WHERE source_medium IS NULL
   OR lower(src || ' / ' || coalesce(med, '(none)')) <> lower(trim(source_medium))
