"""Connected components, and cross-device person stitching with them.

Client ids (``user_pseudo_id``) that logged in with the same customer id
(``user_id``) belong to one person, across any number of hops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b) with the smallest node of its component.

    Columns: node, component. Each round takes the smallest label among a
    node's neighbours, then the label of that label, so the number of rounds
    grows with the logarithm of the longest chain. Labels are written to the
    shared checkpoint folder after each round; the loop ends when none changes.
    """
    ends = edges.where("a is not null and b is not null")
    near = materialize(ends.select(F.col("a").alias("node"), F.col("b").alias("neighbour"))
                       .unionAll(ends.select("b", "a")).distinct())
    labels = materialize(near.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("component")))
    while True:
        seen = labels.select(F.col("node").alias("neighbour"), F.col("component").alias("seen"))
        lower = near.join(seen, "neighbour").groupBy("node").agg(F.min("seen").alias("seen"))
        step = labels.join(lower, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "seen").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        step = materialize(step.join(jump, "component").select(
            "node", "old", F.least("component", "further").alias("component")))
        labels = step.select("node", "component")
        if step.where("component != old").isEmpty():
            return labels


def client_customer_edges(events: DataFrame) -> DataFrame:
    """Distinct (client id, customer id) pairs of logged-in events."""
    return events.where(F.col("user_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("client"), F.col("user_id").alias("customer")).distinct()


def connected_clients(edges: DataFrame) -> DataFrame:
    """Label every client with the smallest client id of its component: client, person_id.

    Each client is linked to the smallest client of each of its customers, so a
    customer with very many clients adds one link per client.
    """
    first = edges.groupBy("customer").agg(F.min("client").alias("b"))
    links = edges.join(first, "customer").select(F.col("client").alias("a"), "b")
    return connected_components(links).select(
        F.col("node").alias("client"), F.col("component").alias("person_id"))


def stitch_users(events: DataFrame) -> DataFrame:
    """One row per logged-in client id with its person id, component size and customer count."""
    edges = materialize(client_customer_edges(events))
    comp = connected_clients(edges)
    sizes = comp.groupBy("person_id").agg(F.count(F.lit(1)).alias("component_size"))
    customers = (edges.join(comp, "client").select("person_id", "customer").distinct()
                 .groupBy("person_id").agg(F.count(F.lit(1)).alias("customer_ids")))
    return comp.join(sizes, "person_id").join(customers, "person_id").select(
        F.col("client").alias("user_pseudo_id"), "person_id", "component_size", "customer_ids")
