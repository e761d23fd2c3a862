SELECT i.fetch_id, i.page_offset, i.position, p.property_order, p.point_of_sale,
       substr(i.raw_date, 1, 4) || '-' || substr(i.raw_date, 5, 2) || '-' || substr(i.raw_date, 7, 2) AS report_date,
       {fill:i.source_medium} AS source_medium,
       {fill:i.campaign} AS campaign,
       i.sessions, i.transactions, i.revenue,
       {channel:i.source_medium} AS channel_group
FROM {isolated_rows} i
JOIN analytics_properties p ON p.property_id = i.property_id
WHERE i.is_valid
