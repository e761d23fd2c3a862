"""DataFrame-to-DataFrame operators: events, sessions, dashboard, rollups, quality, sketches."""
