"""Approximate reports: HyperLogLog distinct counts, quantiles and heavy hitters.

Distinct-count sketches are the Apache DataSketches HLL sketches built into
Spark SQL (``hll_sketch_agg``); the per-day sketches can be stored and
merged later with ``hll_union_agg`` without rescanning events. Sketch
aggregation is partial-aggregation friendly and insensitive to
re-delivered events, so none of these jobs shuffles raw events on
``event_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.channels import classify_channel
from trafficlens.functions.cleaning import fill_not_set
from trafficlens.operators.events import DEFAULT_START, event_date_filter

HLL_LG_K = 14  # about 0.8 % relative standard error


def session_key():
    return F.concat_ws("\u0001", F.col("user_pseudo_id"), F.col("session_id").cast("string"))


def daily_session_sketches(events: DataFrame, start_date=DEFAULT_START, end_date=None) -> DataFrame:
    """One HLL sketch of session keys per property, day and event channel (mergeable across days)."""
    ev = events.where(F.col("session_id").isNotNull() & event_date_filter("event_ts", start_date, end_date))
    return ev.groupBy(
        "property_id", F.date_format("event_ts", "yyyy-MM-dd").alias("report_date"),
        classify_channel("source_medium").alias("channel_group"),
    ).agg(F.hll_sketch_agg(session_key(), HLL_LG_K).alias("sessions_sketch"))


def approx_daily_sessions(events: DataFrame, start_date=DEFAULT_START, end_date=None) -> DataFrame:
    """Estimated distinct sessions per property, day and channel."""
    return daily_session_sketches(events, start_date, end_date).select(
        "property_id", "report_date", "channel_group",
        F.hll_sketch_estimate("sessions_sketch").alias("sessions_approx"))


def merge_session_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Estimated distinct sessions over any coarser grouping of stored daily sketches."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sessions_sketch", True)).alias("sessions_approx"))


PERIODS = ("week", "month")


def _by_period(df: DataFrame, day) -> DataFrame:
    """``df`` with a row for each period that holds ``day``: ``period`` and its first day."""
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc(day, p).alias("period_start")) for p in PERIODS))
    return df.withColumn("p", F.explode(periods)).select("*", "p.*").drop("p")


def session_rollup(events: DataFrame, sketches: DataFrame, start_date=DEFAULT_START, end_date=None) -> DataFrame:
    """Estimated distinct sessions per property, channel and week or month, from daily ``sketches`` and from ``events``.

    ``sketches`` are stored :func:`daily_session_sketches` of the same days. A session on several days of a period
    counts once in both estimates.
    """
    keys = ["property_id", "channel_group", "period", "period_start"]
    merged = merge_session_sketches(_by_period(sketches, F.to_date("report_date")), *keys)
    seen = events.where(F.col("session_id").isNotNull() & event_date_filter("event_ts", start_date, end_date)).select(
        "property_id", classify_channel("source_medium").alias("channel_group"), "user_pseudo_id", "session_id",
        F.to_date("event_ts").alias("day"))
    direct = _by_period(seen, F.col("day")).groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(session_key(), HLL_LG_K)).alias("sessions_direct"))
    return merged.withColumnRenamed("sessions_approx", "sessions_merged").join(direct, keys, "full")


def approx_users_by_channel(sessions: DataFrame) -> DataFrame:
    """Estimated distinct users per property, month and session channel."""
    return sessions.groupBy("property_id", F.date_format("start_ts", "yyyy-MM").alias("month"), "channel_group").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_pseudo_id", HLL_LG_K)).alias("users_approx"))


def approx_order_value_quantiles(first_purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Orders and approximate p50 / p90 / p99 order value per property and channel.

    ``percentile_approx`` returns actual values whose rank error is at most
    ``1 / accuracy`` of the group's count.
    """
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return first_purchases.groupBy("property_id", classify_channel("source_medium").alias("channel_group")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"),
    ).select("property_id", "channel_group", "orders",
             F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
             F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
             F.col("_q")[2].cast("decimal(18,2)").alias("p99"))


def heavy_hitter_sources(events: DataFrame, phi: float = 0.01) -> DataFrame:
    """Filled source / medium values above ``phi`` of their property's events.

    Counts are exact over de-duplicated events, which meets any error
    allowance: the de-duplication shuffles a three-column projection on
    ``event_id`` (evenly spread), and the per-source counts are partial
    aggregates of at most one row per source per task.
    """
    ev = events.select("event_id", "property_id", fill_not_set("source_medium").alias("source_medium")).dropDuplicates(["event_id"])
    per = ev.groupBy("property_id", "source_medium").agg(F.count(F.lit(1)).alias("events_approx"))
    totals = per.groupBy("property_id").agg(F.sum("events_approx").alias("_total"))
    return (per.join(totals, "property_id")
            .where(F.col("events_approx") > F.col("_total") * F.lit(phi))
            .select("property_id", "source_medium", "events_approx"))
