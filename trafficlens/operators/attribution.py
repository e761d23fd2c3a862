"""Channel credit for transactions: last non-direct touch, first touch, and a Markov-chain model.

The last-non-direct lookup is an as-of join ("latest qualifying session at
or before the purchase session, within 90 days") done without emitting
session pairs and without one window per user:

1. within each (user, hour) that has a transaction, a running maximum over
   the hour's sessions gives the latest candidate of the same hour;
2. an hourly summary (latest non-direct session per user and hour, a
   partial aggregate) is scanned per user, which holds at most one row per
   active hour, to find the latest candidate in an earlier hour.

A crawler-like client with millions of sessions therefore only ever puts
one row per active hour into a per-user window, and its sessions drop out
early unless it actually bought something.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.channels import CHANNELS

MONEY = "decimal(38,2)"
LOOKBACK_DAYS = 90


def transactions_with_sessions(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """First purchases joined to their session; transactions without a session are left out."""
    s = sessions.select("user_pseudo_id", "session_id", F.col("start_ts").alias("purchase_start_ts"),
                        F.col("channel_group").alias("purchase_channel"))
    return (purchases.where(F.col("session_id").isNotNull())
            .select("transaction_id", "user_pseudo_id", "session_id", "property_id", "revenue",
                    F.date_format("event_ts", "yyyy-MM").alias("month"))
            .join(s, ["user_pseudo_id", "session_id"], "inner"))


def last_non_direct_credit(tx: DataFrame, sessions: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Channel credited to each transaction of :func:`transactions_with_sessions`."""
    nd = (sessions.where(F.col("channel_group") != "Direct")
          .select("user_pseudo_id", "session_id", "start_ts", "channel_group")
          .join(tx.select("user_pseudo_id").distinct(), "user_pseudo_id", "left_semi")
          .withColumn("bucket", F.date_trunc("hour", "start_ts")))
    cand = F.struct(F.col("start_ts"), F.col("session_id"), F.col("channel_group"))
    txd = tx.withColumn("bucket", F.date_trunc("hour", "purchase_start_ts"))

    # 1. Same-hour candidates: per (user, hour) with a transaction, sessions then transactions in time order.
    tx_hours = txd.select("user_pseudo_id", "bucket").distinct()
    same_hour_sessions = nd.join(tx_hours, ["user_pseudo_id", "bucket"], "left_semi").select(
        "user_pseudo_id", "bucket", F.col("start_ts").alias("t"), F.lit(0).alias("kind"),
        cand.alias("c"), F.lit(None).cast("string").alias("transaction_id"))
    tx_rows = txd.select("user_pseudo_id", "bucket", F.col("purchase_start_ts").alias("t"), F.lit(1).alias("kind"),
                         F.lit(None).cast(same_hour_sessions.schema["c"].dataType).alias("c"), "transaction_id")
    w_hour = (Window.partitionBy("user_pseudo_id", "bucket").orderBy("t", "kind", "c")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_hour = (same_hour_sessions.unionByName(tx_rows)
                .withColumn("best", F.max("c").over(w_hour))
                .where(F.col("kind") == 1).select("transaction_id", F.col("best").alias("same_hour")))

    # 2. Earlier hours: one summary row per (user, hour), scanned per user. A transaction row sorts
    #    before the summary row of its own hour, so its running maximum covers earlier hours only.
    hourly = nd.groupBy("user_pseudo_id", "bucket").agg(F.max(cand).alias("c"))
    best_t = hourly.schema["c"].dataType
    hourly_rows = hourly.select("user_pseudo_id", "bucket", F.lit(1).alias("kind"), "c",
                              F.lit(None).cast("string").alias("transaction_id"))
    tx_hour_rows = txd.select("user_pseudo_id", "bucket", F.lit(0).alias("kind"),
                             F.lit(None).cast(best_t).alias("c"), "transaction_id")
    w_user = (Window.partitionBy("user_pseudo_id").orderBy("bucket", "kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (hourly_rows.unionByName(tx_hour_rows)
               .withColumn("best", F.max("c").over(w_user))
               .where(F.col("kind") == 0).select("transaction_id", F.col("best").alias("earlier")))

    j = txd.join(same_hour, "transaction_id", "left").join(earlier, "transaction_id", "left")
    lower = F.col("purchase_start_ts") - F.expr(f"INTERVAL {lookback_days} DAYS")

    def in_window(c: str):
        return F.when(F.col(f"{c}.start_ts") >= lower, F.col(f"{c}.channel_group"))

    return j.select("transaction_id", "property_id", "month", "revenue",
                    F.coalesce(in_window("same_hour"), in_window("earlier"), F.col("purchase_channel")).alias("channel_group"))


def credit_totals(credited: DataFrame) -> DataFrame:
    """Transactions and revenue per property, month and credited channel."""
    return credited.groupBy("property_id", "month", "channel_group").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("revenue").cast(MONEY).alias("revenue"))


def first_touch_credit(tx: DataFrame, sessions: DataFrame) -> DataFrame:
    """Credit each transaction to the channel of the buyer's earliest session."""
    first = sessions.groupBy("user_pseudo_id").agg(
        F.min(F.struct("start_ts", "session_id", "channel_group")).alias("f"))
    return tx.join(first, "user_pseudo_id").select(
        "transaction_id", "property_id", "month", "revenue", F.col("f.channel_group").alias("channel_group"))


# ---------------------------------------------------------------- Markov chain

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def neighbour_sessions(sessions: DataFrame) -> DataFrame:
    """Each session with the user's previous and next session (by start, ties by session_id).

    Computed without a window over a user's whole history: inside each
    (user, hour) a window gives the neighbours within the hour, and a window
    over per-hour summaries (one row per active hour) gives the last session
    of the previous active hour and the existence of a later one.
    """
    key = F.struct("start_ts", "session_id", "channel_group", "converted")
    s = sessions.select("user_pseudo_id", "start_ts", "session_id", "channel_group",
                        (F.col("purchases") > 0).alias("converted")).withColumn("bucket", F.date_trunc("hour", "start_ts"))
    in_hour = Window.partitionBy("user_pseudo_id", "bucket").orderBy("start_ts", "session_id")
    s = s.withColumn("_prev", F.lag(key).over(in_hour)).withColumn("_next_in_hour", F.lead("session_id").over(in_hour))
    hours = s.groupBy("user_pseudo_id", "bucket").agg(F.max(key).alias("_last"))
    over_hours = Window.partitionBy("user_pseudo_id").orderBy("bucket")
    hours = (hours.withColumn("_prev_hour_last", F.lag("_last").over(over_hours))
            .withColumn("_later_hour", F.lead("bucket").over(over_hours)).drop("_last"))
    j = s.join(hours, ["user_pseudo_id", "bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_hour_last"))
    return j.select("user_pseudo_id", "session_id", "start_ts", "channel_group", "converted",
                    prev["channel_group"].alias("prev_channel"), prev["converted"].alias("prev_converted"),
                    (F.col("_next_in_hour").isNull() & F.col("_later_hour").isNull()).alias("is_last"))


def journey_transitions(sessions: DataFrame) -> DataFrame:
    """Counts of channel-to-channel steps over user journeys.

    A journey is a user's sessions in start order, cut after each session
    with a purchase: it starts at ``(start)``, moves through the sessions'
    channels and ends at ``(conversion)`` (purchase) or ``(null)`` (the
    user's last session without purchase). The result has at most
    (channels + 2)^2 rows.
    """
    s = neighbour_sessions(sessions)
    into = s.select(F.when(F.col("prev_channel").isNull() | F.col("prev_converted"), F.lit(START))
                    .otherwise(F.col("prev_channel")).alias("src"),
                    F.col("channel_group").alias("dst"))
    out = s.where(F.col("converted") | F.col("is_last")).select(
        F.col("channel_group").alias("src"),
        F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("dst"))
    return into.unionByName(out).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def _conversion_probability(states: list[str], counts: dict[tuple[str, str], int], removed: str | None) -> float:
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    P = np.zeros((n, n))
    for (a, b), c in counts.items():
        if a in idx and b in idx:
            P[idx[a], idx[b]] += c
    rows = P.sum(axis=1, keepdims=True)
    P = np.divide(P, rows, out=np.zeros_like(P), where=rows > 0)
    if removed is not None:
        r = idx[removed]
        moved = P[:, r].copy()
        P[:, r] = 0.0
        P[:, idx[NULL]] += moved
        P[r, :] = 0.0
        P[r, idx[NULL]] = 1.0
    transient = [i for s, i in idx.items() if s not in (CONVERSION, NULL)]
    Q = P[np.ix_(transient, transient)]
    R = P[np.ix_(transient, [idx[CONVERSION]])]
    absorb = np.linalg.solve(np.eye(len(transient)) - Q + 1e-12 * np.eye(len(transient)), R)
    return float(absorb[transient.index(idx[START]), 0])


def markov_removal_effects(spark: SparkSession, transitions: DataFrame) -> DataFrame:
    """Removal effect and share of conversions per channel from a transition-count table.

    The transition table is bounded by the number of channels, so it is
    brought to the driver and solved as a small absorbing Markov chain.
    """
    counts = {(r["src"], r["dst"]): int(r["n"]) for r in transitions.collect()}
    channels = sorted({s for pair in counts for s in pair} - {START, CONVERSION, NULL})
    states = [START, *channels, CONVERSION, NULL]
    total_conv = sum(c for (a, b), c in counts.items() if b == CONVERSION)
    base = _conversion_probability(states, counts, None) if channels else 0.0
    effects = {ch: (max(0.0, 1.0 - _conversion_probability(states, counts, ch) / base) if base > 0 else 0.0)
               for ch in channels}
    norm = sum(effects.values())
    rows = [(ch, float(effects[ch]), float(effects[ch] / norm) if norm > 0 else 0.0,
             float(total_conv * effects[ch] / norm) if norm > 0 else 0.0) for ch in channels]
    return spark.createDataFrame(
        rows, "channel_group string, removal_effect double, credit_share double, attributed_conversions double")


__all__ = ["CHANNELS", "transactions_with_sessions", "last_non_direct_credit", "credit_totals",
           "first_touch_credit", "journey_transitions", "markov_removal_effects"]
