"""trafficlens: marketing-traffic reporting on Apache Spark.

The library turns raw site and app tracking events, or saved pages of an
analytics reporting service, into a daily dashboard table of sessions,
transactions and revenue by point of sale, source / medium and campaign,
with a marketing channel assigned by ordered rules, and a family of
analyses built on the same tables (sessions, attribution, data quality,
approximate sketches, streaming refreshes).

Every job is a chain of DataFrame operations; nothing is collected to the
driver except bounded summaries (a run id, a channel transition matrix).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
