SELECT p.point_of_sale,
       substr(r.report_date, 1, 4) || '-' || substr(r.report_date, 5, 2) || '-' || substr(r.report_date, 7, 2) AS report_date,
       {fill:r.source_medium} AS source_medium,
       {fill:r.campaign} AS campaign,
       r.sessions, r.transactions, r.revenue,
       {channel:r.source_medium} AS channel_group
FROM {traffic_report} r
JOIN analytics_properties p ON p.property_id = r.property_id
WHERE r.sessions > 0 OR r.revenue > 0
