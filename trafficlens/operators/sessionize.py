"""Gap-based sessions ("a new window starts after more than N minutes of inactivity").

The classic formulation runs a window over each client's whole event
history, which puts a heavy client (a crawler with a tenth of all events)
into a single task. Here events are cut into hourly buckets per client:

1. inside a (client, hour) bucket a window gives each event its predecessor
   and the number of window starts so far;
2. a per-client window over bucket summaries (at most one row per active
   hour) tells whether a bucket's first event starts a window, from the last
   event of the previous non-empty bucket, and counts the starts before it;
3. window numbers are the sum of both counts, so events and summaries are
   joined once.

Every window therefore holds at most one client-hour of events or one row
per client-hour, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, keys: Sequence[str], ts: str = "event_ts", order: str = "event_id",
               gap_seconds: int = 1800) -> DataFrame:
    """Add ``window_no``: per ``keys``, a new window starts when the gap to the previous event exceeds the limit."""
    keys = list(keys)
    e = events.withColumn("_b", F.date_trunc("hour", F.col(ts)))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(ts, order)

    def gap_exceeded(previous: str, current: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.col(previous), F.col(current)) > gap_seconds * 1_000_000

    e = e.withColumn("_prev", F.lag(ts).over(in_bucket))
    e = e.withColumn("_start", F.coalesce(gap_exceeded("_prev", ts), F.lit(False)).cast("long"))
    buckets = e.groupBy(*keys, "_b").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.sum("_start").alias("_n"))
    over_buckets = Window.partitionBy(*keys).orderBy("_b")
    buckets = buckets.withColumn("_before", F.lag("_last").over(over_buckets))
    buckets = buckets.withColumn("_opens", F.coalesce(gap_exceeded("_before", "_first"), F.lit(True)).cast("long"))
    base = F.sum(F.col("_n") + F.col("_opens")).over(
        over_buckets.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    running = F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    e = e.withColumn("_running", running).join(buckets.select(*keys, "_b", base.alias("_base")), [*keys, "_b"])
    return e.withColumn("window_no", F.col("_base") + F.col("_running")).drop("_b", "_prev", "_start", "_running", "_base")


def activity_windows(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per (property_id, user_pseudo_id) inactivity window with span, events and page views."""
    keys = ["property_id", "user_pseudo_id"]
    s = sessionize(events.select(*keys, "event_id", "event_ts", "event_name"), keys, gap_seconds=gap_seconds)
    return s.groupBy(*keys, "window_no").agg(
        F.min("event_ts").alias("window_start"), F.max("event_ts").alias("window_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_name") == "page_view", 1)).alias("page_views"),
    ).drop("window_no")
