"""What led to a purchase: channel paths, and credit models next to each other.

A client's sessions are never paired with each of its transactions. Paths are put together from one summary per
client and day, with single sessions only on the two days where the lookback ends. Journeys, which end at each
session with a transaction, are told apart by a running count of such sessions, hour by hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.attribution import (
    LOOKBACK_DAYS, MONEY, credit_totals, first_touch_credit, journey_transitions, last_non_direct_credit,
    markov_removal_effects)
from trafficlens.session import materialize

CLIENT = "user_pseudo_id"


def _merged(channels: Column) -> Column:
    """Neighbouring equal channels written once."""
    return F.filter(channels, lambda c, i: (i == 0) | (c != F.get(channels, i - 1)))


def _by_day(visits: DataFrame, owner: str) -> DataFrame:
    """path (channels in order), n (sessions) and first (start) of the sessions of each ``owner`` and day."""
    ordered = F.array_sort(F.collect_list(F.struct("start_ts", "session_id", "channel_group")))
    days = visits.groupBy(owner, "day").agg(ordered.alias("s"), F.count(F.lit(1)).alias("n"), F.min("start_ts").alias("first"))
    return days.select(owner, "day", _merged(F.col("s.channel_group")).alias("path"), "n", "first")


def conversion_paths(tx: DataFrame, sessions: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Transactions, revenue, mean sessions and mean days per property and sequence of channels before the purchase.

    ``tx`` comes from :func:`~trafficlens.operators.attribution.transactions_with_sessions`. A path holds the
    client's sessions of the lookback in order of start, the purchase's own session last.
    """
    since = F.col("purchase_start_ts") - F.expr(f"INTERVAL {lookback_days} DAYS")
    tx = tx.withColumn("since", since).withColumn("first_day", F.to_date("since")).withColumn("last_day", F.to_date("purchase_start_ts"))
    visits = sessions.join(tx.select(CLIENT).distinct(), CLIENT, "left_semi").select(
        CLIENT, "session_id", "start_ts", "channel_group", F.to_date("start_ts").alias("day"))
    between = tx.select("transaction_id", CLIENT, "first_day", "last_day").join(_by_day(visits, CLIENT), CLIENT).where(
        "day > first_day and day < last_day").select("transaction_id", "day", "path", "n", "first")
    at_ends = tx.select("transaction_id", CLIENT, F.col("session_id").alias("own_id"), "since", "purchase_start_ts",
                        F.explode(F.array_distinct(F.array("first_day", "last_day"))).alias("day")).join(visits, [CLIENT, "day"])
    at_ends = _by_day(at_ends.where("start_ts >= since and start_ts <= purchase_start_ts and session_id != own_id"), "transaction_id")
    before = between.unionByName(at_ends).groupBy("transaction_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "path"))).alias("days"), F.sum("n").alias("n"), F.min("first").alias("first"))
    steps = F.array_append(F.coalesce(F.flatten("days.path"), F.array().cast("array<string>")), F.col("purchase_channel"))
    span = F.expr("timestampdiff(MICROSECOND, coalesce(first, purchase_start_ts), purchase_start_ts)") / F.lit(86_400e6)
    paths = tx.join(before, "transaction_id", "left").select("property_id", "revenue", "n", steps.alias("steps"), span.alias("days"))
    return paths.groupBy("property_id", F.array_join(_merged(F.col("steps")), " > ").alias("path")).agg(
        F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.avg(F.coalesce("n", F.lit(0)) + 1).alias("mean_sessions"), F.avg("days").alias("mean_days"))


def numbered_journeys(sessions: DataFrame) -> DataFrame:
    """``sessions`` with ``journey``: how many earlier sessions of the client had ``purchases``."""
    bought = (F.col("purchases") > 0).cast("long")
    hour = sessions.withColumn("hour", F.date_trunc("hour", "start_ts"))
    in_hour = Window.partitionBy(CLIENT, "hour").orderBy("start_ts", "session_id").rowsBetween(Window.unboundedPreceding, -1)
    over_hours = Window.partitionBy(CLIENT).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hour.groupBy(CLIENT, "hour").agg(F.sum(bought).alias("n")).select(
        CLIENT, "hour", F.coalesce(F.sum("n").over(over_hours), F.lit(0)).alias("before"))
    here = F.coalesce(F.sum(bought).over(in_hour), F.lit(0))
    return hour.withColumn("here", here).join(hours, [CLIENT, "hour"]).withColumn("journey", F.col("before") + F.col("here")).drop(
        "hour", "here", "before")


def markov_credit(tx: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each transaction split over the channels of its journey in proportion to their removal effects.

    Columns: property_id, month, channel_group, share (of the transaction), revenue. A session ends a journey when a
    transaction of ``tx`` belongs to it; where no channel of a journey has an effect, all share alike.
    """
    own = tx.groupBy(CLIENT, "session_id").agg(F.count(F.lit(1)).alias("purchases"))
    visits = materialize(sessions.select(CLIENT, "session_id", "start_ts", "channel_group").join(own, [CLIENT, "session_id"], "left")
                         .withColumn("purchases", F.coalesce("purchases", F.lit(0))))
    # At most one row per channel.
    found = markov_removal_effects(sessions.sparkSession, journey_transitions(visits)).collect()
    effect = F.create_map(*[F.lit(x) for r in found for x in (r["channel_group"], r["removal_effect"])]) if found else F.lit(None).cast(
        "map<string, double>")
    buyers = numbered_journeys(visits.join(tx.select(CLIENT).distinct(), CLIENT, "left_semi"))
    ends = buyers.where("purchases > 0").select(CLIENT, "session_id", "journey")
    channels = buyers.groupBy(CLIENT, "journey").agg(F.collect_set("channel_group").alias("channels"))
    weights = F.transform("channels", lambda c: F.struct(c.alias("channel_group"), F.element_at(effect, c).alias("w")))
    credited = tx.join(ends, [CLIENT, "session_id"]).join(channels, [CLIENT, "journey"]).withColumn("weights", weights)
    total = F.aggregate("weights", F.lit(0.0), lambda a, w: a + w["w"])
    split = credited.select("property_id", "month", "revenue", total.alias("total"), F.size("channels").alias("n"), F.explode("weights").alias("c"))
    share = F.when(F.col("total") > 0, F.col("c.w") / F.col("total")).otherwise(1 / F.col("n"))
    return split.select("property_id", "month", F.col("c.channel_group").alias("channel_group"), share.alias("share"),
                        (share * F.coalesce("revenue", F.lit(0)).cast("double")).alias("revenue"))


def attribution_comparison(tx: DataFrame, sessions: DataFrame) -> DataFrame:
    """Transactions and revenue per property, month and channel under the last non-direct, first touch and Markov models."""
    keys = ["property_id", "month", "channel_group"]
    models = {
        "last_non_direct": credit_totals(last_non_direct_credit(tx, sessions)),
        "first_touch": credit_totals(first_touch_credit(tx, sessions)),
        "markov": markov_credit(tx, sessions).groupBy(*keys).agg(F.sum("share").alias("transactions"), F.sum("revenue").alias("revenue")),
    }
    types = {"transactions": {"markov": "double"}, "revenue": {"markov": "double"}}
    names = [(value, model, types[value].get(model, kind)) for value, kind in (("transactions", "long"), ("revenue", MONEY)) for model in models]
    rows = None
    for model, credit in models.items():
        part = credit.select(*keys, *((F.col(value) if m == model else F.lit(None)).cast(kind).alias(f"{m}_{value}") for value, m, kind in names))
        rows = part if rows is None else rows.unionAll(part)
    return rows.groupBy(*keys).agg(*(F.coalesce(F.sum(f"{m}_{value}"), F.lit(0)).cast(kind).alias(f"{m}_{value}") for value, m, kind in names))
