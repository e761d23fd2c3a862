"""Customers across their devices: orders, and value over time by the channel that first brought a person.

A person is a group of client ids that share customer ids; a client id that never logged in is a person of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.channels import classify_channel
from trafficlens.operators.attribution import MONEY
from trafficlens.operators.events import dedupe_events
from trafficlens.operators.graph import client_customer_edges, connected_clients
from trafficlens.session import materialize

CLIENT = "user_pseudo_id"

# Campaign labels that mean no campaign.
NO_CAMPAIGN = ["", "(not set)", "(direct)", "(organic)", "(referral)"]


def with_person(df: DataFrame, persons: DataFrame) -> DataFrame:
    """``df`` with ``person_id`` of its client ids. ``persons``: client, person_id of those that logged in."""
    known = persons.select(F.col("client").alias(CLIENT), F.col("person_id").alias("known"))
    return df.join(known, CLIENT, "left").withColumn("person_id", F.coalesce("known", CLIENT)).drop("known")


def persons_of(events: DataFrame) -> DataFrame:
    """client, person_id of every client id that logged in."""
    return connected_clients(client_customer_edges(events))


def refunds(events: DataFrame) -> DataFrame:
    """transaction_id, refunded: the sum of each transaction's refunds (negative as recorded), copies counted once."""
    rows = events.where("event_name = 'refund' and transaction_id is not null").select("event_id", "transaction_id", "revenue")
    return dedupe_events(rows).groupBy("transaction_id").agg(F.sum("revenue").alias("refunded"))


def _value(revenue: str = "revenue") -> Column:
    return (F.coalesce(revenue, F.lit(0)) + F.coalesce("refunded", F.lit(0))).cast(MONEY)


def customer_value_by_acquisition(tx: DataFrame, sessions: DataFrame, events: DataFrame, persons: DataFrame) -> DataFrame:
    """Cumulative buyers, transactions and revenue per month since the first session, by its month and channel.

    ``tx`` comes from :func:`~trafficlens.operators.attribution.transactions_with_sessions`. Every cohort has a row for
    each month up to the latest one with a session. A transaction counts in the month of its session, less refunds.
    """
    first = with_person(sessions.select(CLIENT, "session_id", "start_ts", "channel_group"), persons).groupBy("person_id").agg(
        F.min(F.struct("start_ts", CLIENT, "session_id", "channel_group")).alias("f"))
    first = first.select("person_id", F.trunc("f.start_ts", "month").alias("began"), F.col("f.channel_group").alias("first_channel"))
    sizes = first.groupBy("began", "first_channel").agg(F.count(F.lit(1)).alias("persons"))
    latest = sessions.agg(F.trunc(F.max("start_ts"), "month").alias("latest"))

    def months(until: str | Column) -> Column:
        return F.months_between(until, "began").cast("int")

    grid = sizes.crossJoin(F.broadcast(latest)).select("*", F.explode(F.sequence(F.lit(0), months("latest"))).alias("months_after"))
    bought = with_person(tx.join(refunds(events), "transaction_id", "left"), persons).join(first, "person_id").select(
        "began", "first_channel", "person_id", months(F.trunc("purchase_start_ts", "month")).alias("months_after"), _value().alias("value"))
    # Per person first, so that a buyer counts from the first purchase on.
    by_person = bought.groupBy("began", "first_channel", "person_id", "months_after").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("value").alias("revenue"))
    first_bought = by_person.groupBy("began", "first_channel", "person_id").agg(F.min("months_after").alias("months_after"))
    changes = by_person.select("began", "first_channel", "months_after", F.lit(0).alias("buyers"), "transactions", "revenue").unionByName(
        first_bought.select("began", "first_channel", "months_after", F.lit(1).alias("buyers"), F.lit(0).alias("transactions"),
                            F.lit(0).cast(MONEY).alias("revenue")))
    totals = ["buyers", "transactions", "revenue"]
    changes = changes.groupBy("began", "first_channel", "months_after").agg(*(F.sum(c).alias(c) for c in totals))
    so_far = Window.partitionBy("began", "first_channel").orderBy("months_after").rowsBetween(Window.unboundedPreceding, 0)
    rows = grid.join(changes, ["began", "first_channel", "months_after"], "left").select(
        F.date_format("began", "yyyy-MM").alias("cohort_month"), "first_channel", "months_after", "persons",
        *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(MONEY if c == "revenue" else "long").alias(c) for c in totals))
    return rows.select("*", (F.col("revenue").cast("double") / F.col("persons")).alias("revenue_per_person"))


def order_facts(purchases: DataFrame, sessions: DataFrame, events: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per order with its buyer, traffic source, value after refunds and place among the person's orders.

    ``purchases`` comes from :func:`~trafficlens.operators.events.first_purchases`. An order outside any session keeps
    the labels of its own event.
    """
    labels = sessions.select(CLIENT, "session_id", F.struct("source_medium", "campaign", "channel_group").alias("s"))
    own = F.struct("source_medium", "campaign", classify_channel("source_medium").alias("channel_group"))
    orders = with_person(purchases.join(labels, [CLIENT, "session_id"], "left").join(refunds(events), "transaction_id", "left"), persons)
    orders = orders.withColumn("label", F.when(F.col("session_id").isNull(), own).otherwise(F.col("s")))
    by_person = Window.partitionBy("person_id").orderBy("event_ts", "transaction_id")
    gap = F.expr("timestampdiff(MICROSECOND, previous, event_ts)") / F.lit(86_400e6)
    return orders.withColumn("previous", F.lag("event_ts").over(by_person)).withColumn("order_number", F.row_number().over(by_person)).select(
        "transaction_id", "property_id", "person_id", CLIENT, "session_id", F.col("event_ts").alias("ordered_at"), "label.*",
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"), F.coalesce("refunded", F.lit(0)).cast(MONEY).alias("refunded"),
        _value().alias("net_revenue"), F.col("order_number").cast("long"), gap.alias("days_since_previous"))


def open_carts(events: DataFrame, persons: DataFrame) -> DataFrame:
    """People with cart events after their last purchase on any device, and the customer ids to reach them by.

    One row per person: opened_at, last_cart_at and cart_events of the open cart, reached_checkout, customer_ids.
    A purchase without transaction id closes a cart too; a refund doesn't.
    """
    kind = F.when(F.col("event_name") == "purchase", "bought").when(F.col("event_name").isin("add_to_cart", "begin_checkout"), "cart")
    seen = with_person(dedupe_events(events.where(F.col("event_name").isin("purchase", "add_to_cart", "begin_checkout")).select(
        "event_id", CLIENT, "event_ts", "event_name")).withColumn("kind", kind), persons)
    bought = seen.where("kind = 'bought'").groupBy("person_id").agg(F.max("event_ts").alias("bought_at"))
    carts = seen.where("kind = 'cart'").join(bought, "person_id", "left").where("bought_at is null or event_ts > bought_at")
    carts = carts.groupBy("person_id").agg(
        F.min("event_ts").alias("opened_at"), F.max("event_ts").alias("last_cart_at"), F.count(F.lit(1)).alias("cart_events"),
        F.bool_or(F.col("event_name") == "begin_checkout").alias("reached_checkout"))
    customers = with_person(client_customer_edges(events).withColumnRenamed("client", CLIENT), persons).groupBy("person_id").agg(
        F.array_sort(F.collect_set("customer")).alias("customer_ids"))
    return carts.join(customers, "person_id", "left").withColumn(
        "customer_ids", F.coalesce("customer_ids", F.array().cast("array<string>")))


def campaign_overlap(sessions: DataFrame, persons: DataFrame) -> DataFrame:
    """How many people each pair of campaigns reaches in common, with the people each reaches alone or not."""
    reached = with_person(sessions.where(F.col("campaign").isNotNull() & ~F.col("campaign").isin(NO_CAMPAIGN)).select(
        CLIENT, "campaign").distinct(), persons).select("person_id", "campaign").distinct()
    reached = materialize(reached)
    sizes = reached.groupBy("campaign").agg(F.count(F.lit(1)).alias("persons"))
    a, b = (reached.select("person_id", F.col("campaign").alias(f"campaign_{side}")) for side in "ab")
    pairs = a.join(b, "person_id").where("campaign_a < campaign_b").groupBy("campaign_a", "campaign_b").agg(
        F.count(F.lit(1)).alias("persons_both"))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("campaign").alias(f"campaign_{side}"), F.col("persons").alias(f"persons_{side}")), f"campaign_{side}")
    return pairs.select("campaign_a", "campaign_b", "persons_a", "persons_b", "persons_both",
                        (F.col("persons_both") / F.least("persons_a", "persons_b")).alias("share_of_smaller"))
