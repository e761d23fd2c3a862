"""Event-level operators: de-duplication, the daily traffic report, session facts.

Repeated deliveries of one event are identical rows sharing an ``event_id``.
Distinct counts (sessions, transactions) are unaffected by copies, so only
the revenue-bearing events (purchases and refunds, a small fraction) are
de-duplicated for the report; the full event table is never shuffled on
``event_id`` just to drop copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.channels import classify_channel

DEFAULT_START = "2025-01-01"

REPORT_KEYS = ["property_id", "report_date", "source_medium", "campaign"]


def _day_start(value) -> Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.to_timestamp_ntz(F.lit(f"{value} 00:00:00"))


def event_date_filter(ts: str, start_date=DEFAULT_START, end_date=None) -> Column:
    """Calendar date of ``ts`` in ``[start_date, end_date]``; ``end_date=None`` means today.

    Written as a half-open timestamp range so the bounds reach the Parquet
    scan as pushed filters.
    """
    cond = F.col(ts) >= _day_start(start_date)
    if end_date is None:
        upper = F.date_add(F.current_date(), 1).cast("timestamp_ntz")
    else:
        upper = F.date_add(_day_start(end_date).cast("date"), 1).cast("timestamp_ntz")
    return cond & (F.col(ts) < upper)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``; copies are identical, so any one is kept."""
    return events.dropDuplicates(["event_id"])


def report_parts(events: DataFrame, start_date=DEFAULT_START, end_date=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three mergeable parts of the daily report.

    * session pairs: distinct (report key, user_pseudo_id, session_id); a
      pair with null ids marks a key whose events carry no session;
    * purchases: distinct (report key, transaction_id) of purchase events;
    * revenue events: (report key, event_id, revenue) of events with
      revenue, one row per event id.

    Each part is a set, so parts computed on separate batches of events
    can be unioned and de-duplicated again; the report is a count / sum
    over them (:func:`report_from_parts`).
    """
    ev = events.where(event_date_filter("event_ts", start_date, end_date)).select(
        "property_id",
        F.date_format("event_ts", "yyyyMMdd").alias("report_date"),
        "source_medium", "campaign", "user_pseudo_id", "session_id",
        "event_name", "transaction_id", "revenue", "event_id",
    )
    has_session = F.col("session_id").isNotNull()
    pairs = ev.select(*REPORT_KEYS, F.when(has_session, F.col("user_pseudo_id")).alias("u"),
                      F.col("session_id").alias("s")).distinct()
    purchases = (ev.where((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull())
                 .select(*REPORT_KEYS, "transaction_id").distinct())
    revenue = (ev.where(F.col("revenue").isNotNull())
               .select(*REPORT_KEYS, "event_id", "revenue").dropDuplicates(["event_id"]))
    return pairs, purchases, revenue


def report_from_parts(pairs: DataFrame, purchases: DataFrame, revenue: DataFrame) -> DataFrame:
    """Sessions, transactions and revenue per report key from the three parts."""
    none = F.lit(None).cast("decimal(18,2)")
    zero = F.lit(0).cast("long")
    rows = (
        pairs.select(*REPORT_KEYS, F.col("s").isNotNull().cast("long").alias("n_sessions"),
                     zero.alias("n_transactions"), none.alias("rev"))
        .unionByName(purchases.select(*REPORT_KEYS, zero.alias("n_sessions"), F.lit(1).cast("long").alias("n_transactions"),
                                      none.alias("rev")))
        .unionByName(revenue.select(*REPORT_KEYS, zero.alias("n_sessions"), zero.alias("n_transactions"),
                                    F.col("revenue").alias("rev")))
    )
    return rows.groupBy(*REPORT_KEYS).agg(
        F.sum("n_sessions").alias("sessions"),
        F.sum("n_transactions").alias("transactions"),
        F.coalesce(F.sum("rev"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue"))


def traffic_report(events: DataFrame, start_date=DEFAULT_START, end_date=None) -> DataFrame:
    """Daily sessions, transactions and revenue per property, date, source / medium and campaign.

    Labels are grouped exactly as recorded (null and empty are separate
    groups). ``sessions`` counts distinct ``(user_pseudo_id, session_id)``
    pairs, ``transactions`` distinct purchase ``transaction_id`` values and
    ``revenue`` sums the revenue of distinct events (refunds subtract).

    Plan: the three parts of :func:`report_parts` are unioned and summed
    per key. Every shuffle is either on a high-cardinality key (session
    pair, event id) or preceded by a partial aggregate, so a hot key (a
    crawler's direct traffic) never concentrates raw events in one task.
    """
    return report_from_parts(*report_parts(events, start_date, end_date))


STEP_EVENTS = ("view_item", "add_to_cart", "begin_checkout", "purchase")


EVENT_NAMES = ("session_start", "page_view", "view_item", "scroll", "user_engagement", "add_to_cart",
               "begin_checkout", "view_search_results", "purchase", "refund")


def session_facts(events: DataFrame, landing: bool = False, steps: bool = False,
                  event_counts: bool = False) -> DataFrame:
    """One row per ``(user_pseudo_id, session_id)``: span, source, channel, events, purchases.

    ``property_id`` comes from the session's earliest event and the labels
    from its earliest event with a source / medium (ties: smallest
    ``event_id``). Copies are dropped with a shuffle on (session, event id),
    which spreads even a single huge session evenly; the session aggregate
    then runs as partial plus final aggregation, so the second shuffle
    carries at most one row per session per task.
    """
    cols = ["user_pseudo_id", "session_id", "event_id", "event_ts", "property_id",
            "source_medium", "campaign", "event_name", "transaction_id", "revenue"]
    if landing:
        cols.append("page_location")
    ev = events.where(F.col("session_id").isNotNull()).select(*cols)
    key = ["user_pseudo_id", "session_id"]
    extra_aggs = []
    extra_cols = []
    if landing:
        extra_aggs.append(F.min(F.when(F.col("page_location").isNotNull(),
                                       F.struct("event_ts", "event_id", "page_location"))).alias("fp"))
        extra_cols.append(F.col("fp.page_location").alias("landing_location"))
    if event_counts:
        for name in EVENT_NAMES:
            extra_aggs.append(F.count(F.when(F.col("event_name") == name, 1)).alias(f"n_{name}"))
            extra_cols.append(f"n_{name}")
    if steps:
        for name in STEP_EVENTS:
            extra_aggs.append(F.max((F.col("event_name") == name).cast("int")).alias(f"has_{name}"))
            extra_cols.append((F.col(f"has_{name}") == 1).alias(f"has_{name}"))
    first_event = F.min(F.struct("event_ts", "event_id", "property_id"))
    first_labelled = F.min(F.when(F.col("source_medium").isNotNull(),
                                  F.struct("event_ts", "event_id", "source_medium", "campaign")))
    facts = (
        ev.dropDuplicates(key + ["event_id"])
        .groupBy(*key)
        .agg(first_event.alias("fe"), first_labelled.alias("fl"),
             F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"),
             F.count(F.lit(1)).alias("events"),
             F.count(F.when(F.col("event_name") == "page_view", 1)).alias("page_views"),
             F.size(F.collect_set(F.when(F.col("event_name") == "purchase", F.col("transaction_id")))).cast("long").alias("purchases"),
             F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue"),
             *extra_aggs)
    )
    return facts.select(
        *key,
        F.col("fe.property_id").alias("property_id"),
        F.col("fl.source_medium").alias("source_medium"),
        F.col("fl.campaign").alias("campaign"),
        classify_channel(F.col("fl.source_medium")).alias("channel_group"),
        "start_ts", "end_ts", "events", "page_views", "purchases", "revenue",
        *extra_cols,
    )


def first_purchases(events: DataFrame) -> DataFrame:
    """Each distinct purchase ``transaction_id`` at its earliest purchase event (ties: smallest event_id).

    Columns: transaction_id, event_ts, event_id, property_id, user_pseudo_id,
    session_id, source_medium, revenue, campaign. Partial aggregation keeps the
    shuffle to one row per transaction per input partition.
    """
    first = F.min(F.struct("event_ts", "event_id", "property_id", "user_pseudo_id", "session_id",
                           "source_medium", "revenue", "campaign"))
    return (
        events.where((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id").agg(first.alias("p"))
        .select("transaction_id", "p.*")
    )
