"""Data-quality reports: late arrivals, purchase integrity, unregistered traffic, bots,
campaign spelling variants, and comparisons of report runs with each other and with events.

Event de-duplication is done on a narrow projection (only the columns a
report needs) after any selective filter, so the ``event_id`` shuffle moves
as little data as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.channels import classify_channel
from trafficlens.functions.cleaning import fill_not_set, parse_float, parse_int64
from trafficlens.operators.joins import null_safe_join
from trafficlens.session import materialize

HOUR_US = 3_600_000_000


def _dedupe(events: DataFrame, *cols: str) -> DataFrame:
    return events.select("event_id", *cols).dropDuplicates(["event_id"])


def late_event_profile(events: DataFrame) -> DataFrame:
    """Arrival delay buckets per property and event date."""
    ev = _dedupe(events, "property_id", "event_ts", "received_at").withColumn(
        "_delay", F.expr("timestampdiff(MICROSECOND, event_ts, received_at)"))
    d = F.col("_delay")
    return ev.groupBy("property_id", F.date_format("event_ts", "yyyy-MM-dd").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(d < 0, 1)).alias("negative"),
        F.count(F.when((d >= 0) & (d <= HOUR_US), 1)).alias("within_1h"),
        F.count(F.when((d > HOUR_US) & (d <= 24 * HOUR_US), 1)).alias("within_1d"),
        F.count(F.when((d > 24 * HOUR_US) & (d <= 72 * HOUR_US), 1)).alias("within_3d"),
        F.count(F.when(d > 72 * HOUR_US, 1)).alias("later"),
        (F.max(d) / F.lit(float(HOUR_US))).alias("max_delay_hours"),
    )


def purchase_integrity(events: DataFrame) -> DataFrame:
    """Per transaction id: purchase and refund events and revenue, double firing, first purchase time."""
    is_purchase = F.col("event_name") == "purchase"
    is_refund = F.col("event_name") == "refund"
    ev = (
        events.where(is_purchase | is_refund)
        .where(F.col("transaction_id").isNotNull() | is_purchase)
        .select("event_id", "transaction_id", "event_name", "event_ts", "revenue")
        .dropDuplicates(["event_id"])
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return ev.groupBy("transaction_id").agg(
        F.count(F.when(is_purchase, 1)).alias("purchase_events"),
        F.count(F.when(is_refund, 1)).alias("refund_events"),
        F.coalesce(F.sum(F.when(is_purchase, F.col("revenue"))), zero).cast("decimal(28,2)").alias("purchase_revenue"),
        F.coalesce(F.sum(F.when(is_refund, F.col("revenue"))), zero).cast("decimal(28,2)").alias("refund_revenue"),
        (F.count(F.when(is_purchase, 1)) > 1).alias("double_fired"),
        F.min(F.when(is_purchase, F.col("event_ts"))).alias("first_purchase_ts"),
    )


def unregistered_property_events(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Traffic of property ids that are not configured, per property and event date."""
    known = properties.select("property_id").distinct()
    ev = (
        events.select("event_id", "property_id", "event_ts", "user_pseudo_id", "session_id")
        .join(known, "property_id", "left_anti")
        .dropDuplicates(["event_id"])
        .withColumn("event_date", F.date_format("event_ts", "yyyy-MM-dd"))
    )
    keys = ["property_id", "event_date"]
    counts = ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    users = ev.select(*keys, "user_pseudo_id").distinct().groupBy(*keys).agg(F.count("user_pseudo_id").alias("users"))
    sessions = (ev.where(F.col("session_id").isNotNull()).select(*keys, "user_pseudo_id", "session_id").distinct()
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions")))
    out = null_safe_join(null_safe_join(counts, users, keys, "left"), sessions, keys, "left")
    return out.select(*keys, "events", F.coalesce("users", F.lit(0)).alias("users"),
                      F.coalesce("sessions", F.lit(0)).alias("sessions"))


def bot_clients(events: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Client ids holding more than ``max_share`` of all (de-duplicated) events.

    Events are counted per client once. At most ``1 / max_share`` clients can qualify, so the list is
    broadcast with a proven bound, and only their events are read for the details.
    """
    per_user = materialize(_dedupe(events, "user_pseudo_id").groupBy("user_pseudo_id").agg(F.count(F.lit(1)).alias("events")))
    # One-row total, attached by a broadcast equi-join on a constant key.
    total = per_user.agg(F.sum("events").alias("_total")).withColumn("_one", F.lit(1))
    heavy = F.broadcast(per_user.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
                        .where(F.col("events") > F.col("_total") * F.lit(max_share))
                        .select("user_pseudo_id", "events", (F.col("events") / F.col("_total")).alias("share_of_events")))
    details = (events.select("event_id", "user_pseudo_id", "event_ts", "session_id", "event_name")
               .join(heavy.select("user_pseudo_id"), "user_pseudo_id", "left_semi").dropDuplicates(["event_id"])
               .groupBy("user_pseudo_id").agg(
                   F.count_distinct(F.to_date("event_ts")).alias("days_active"),
                   F.count_distinct("session_id").alias("sessions"),
                   F.count(F.when(F.col("event_name") == "purchase", 1)).alias("purchases")))
    return heavy.join(details, "user_pseudo_id", "left").select(
        "user_pseudo_id", "events", "share_of_events",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("days_active", "sessions", "purchases")))


def without_clients(events: DataFrame, clients: DataFrame) -> DataFrame:
    """Events minus every event of the listed clients (a bounded list, broadcast)."""
    return events.join(F.broadcast(clients.select("user_pseudo_id").distinct()), "user_pseudo_id", "left_anti")


def label_spelling_variants(events: DataFrame, column: str = "campaign") -> DataFrame:
    """Raw values of a label column that collapse to the same trimmed, lower-cased text.

    One row per (norm, raw value) for every norm with at least two raw
    values, with the raw value's events and sessions and the norm's
    number of variants.
    """
    norm = F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))
    visits = (events.where(F.col(column).isNotNull() & (F.col(column) != ""))
              .select("event_id", column, "user_pseudo_id", "session_id").dropDuplicates(["event_id"])
              .groupBy(column, "user_pseudo_id", "session_id").agg(F.count(F.lit(1)).alias("n")))
    labels = visits.groupBy(column).agg(F.sum("n").alias("events"), F.count("session_id").alias("sessions"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("norm"))
    return labels.withColumn("norm", norm).withColumn("variants", variants).where("variants >= 2").select(
        "norm", column, "events", "sessions", "variants")


def campaign_spelling_variants(events: DataFrame) -> DataFrame:
    """Campaign names that differ only in letter case or surrounding white space."""
    return label_spelling_variants(events, "campaign")


def numeric_report_totals(rows: DataFrame, prefix: str) -> DataFrame:
    """Sums of text metrics per point of sale, day and channel, parsed as the validity rule parses them."""
    rev = parse_float("revenue")
    rev = F.when(F.isnan(rev), F.lit(0.0)).otherwise(rev)
    return rows.groupBy("point_of_sale", "report_date", "channel_group").agg(
        F.coalesce(F.sum(parse_int64("sessions")), F.lit(0)).alias(f"{prefix}_sessions"),
        F.coalesce(F.sum(F.coalesce(parse_int64("transactions"), F.lit(0))), F.lit(0)).alias(f"{prefix}_transactions"),
        F.coalesce(F.sum(rev), F.lit(0.0)).alias(f"{prefix}_revenue"))


def events_report_reconciliation(report_dash: DataFrame, event_dash: DataFrame) -> DataFrame:
    """Service report (dashboard rows of one run) next to the same report recomputed from events."""
    keys = ["point_of_sale", "report_date", "channel_group"]
    report_dash = materialize(report_dash)
    a = numeric_report_totals(report_dash, "report")
    dates = report_dash.select("report_date").distinct()
    b = event_dash.join(dates, "report_date", "left_semi").groupBy(*keys).agg(
        F.sum("sessions").alias("event_sessions"), F.sum("transactions").alias("event_transactions"),
        F.sum(F.col("revenue").cast("double")).alias("event_revenue"))
    j = a.join(b, keys, "full")

    def c(name, zero):
        return F.coalesce(F.col(name), F.lit(zero))

    return j.select(
        *keys,
        c("report_sessions", 0).cast("long").alias("report_sessions"),
        c("event_sessions", 0).cast("long").alias("event_sessions"),
        (c("event_sessions", 0) - c("report_sessions", 0)).cast("long").alias("sessions_diff"),
        c("report_transactions", 0).cast("long").alias("report_transactions"),
        c("event_transactions", 0).cast("long").alias("event_transactions"),
        (c("event_transactions", 0) - c("report_transactions", 0)).cast("long").alias("transactions_diff"),
        c("report_revenue", 0.0).alias("report_revenue"),
        c("event_revenue", 0.0).alias("event_revenue"),
        (c("event_revenue", 0.0) - c("report_revenue", 0.0)).alias("revenue_diff"))


def fetch_restatements(history: DataFrame, run_times: DataFrame) -> DataFrame:
    """Per run, point of sale and date: totals next to the previous run's totals for the same day.

    ``run_times`` has one row per (fetch_id, point_of_sale) with its latest
    ``fetched_at``; runs are ordered by it per point of sale.
    """
    rev = parse_float("revenue")
    rev = F.when(F.isnan(rev), F.lit(0.0)).when(rev.isin(float("inf"), float("-inf")), F.lit(None)).otherwise(rev)
    per = materialize(history.groupBy("fetch_id", "point_of_sale", "report_date").agg(
        F.coalesce(F.sum(parse_int64("sessions")), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.sum(rev), F.lit(0.0)).alias("revenue")))
    runs = run_times.join(per.select("fetch_id", "point_of_sale").distinct(), ["fetch_id", "point_of_sale"], "left_semi")
    w = Window.partitionBy("point_of_sale").orderBy("fetched_at", "fetch_id")
    prev_run = runs.withColumn("prev_fetch_id", F.lag("fetch_id").over(w)).where(F.col("prev_fetch_id").isNotNull())
    cur = per.join(prev_run.select("fetch_id", "point_of_sale", "prev_fetch_id"), ["fetch_id", "point_of_sale"])
    prev = per.select(F.col("fetch_id").alias("prev_fetch_id"), "point_of_sale", "report_date",
                      F.col("sessions").alias("prev_sessions"), F.col("revenue").alias("prev_revenue"))
    j = cur.join(prev, ["prev_fetch_id", "point_of_sale", "report_date"], "inner")
    return j.select("fetch_id", "point_of_sale", "report_date", "prev_fetch_id", "sessions", "prev_sessions",
                    (F.col("sessions") - F.col("prev_sessions")).alias("sessions_delta"),
                    "revenue", "prev_revenue", (F.col("revenue") - F.col("prev_revenue")).alias("revenue_delta"))


def event_channel(source_medium: str = "source_medium"):
    """Channel of an event's own (filled) source / medium."""
    return classify_channel(fill_not_set(source_medium))
