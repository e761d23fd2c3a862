SELECT a.fetch_id, min(a.fetched_at) AS began_at, max(a.fetched_at) AS fetched_at
FROM report_archive a SEMI JOIN analytics_properties p ON p.property_id = a.property_id
WHERE a.fetch_id IN (SELECT fetch_id FROM {report_run_coverage} c WHERE publishable)
GROUP BY a.fetch_id
