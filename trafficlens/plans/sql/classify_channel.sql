SELECT source_medium, {channel:source_medium} AS channel_group
FROM (SELECT DISTINCT source_medium FROM traffic_events) s
