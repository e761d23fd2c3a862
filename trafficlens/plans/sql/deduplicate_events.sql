SELECT DISTINCT * FROM traffic_events
