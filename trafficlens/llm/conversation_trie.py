"""Prefix trie of conversations: how much of them is shared, and what sharing it would save.

Every distinct beginning of a conversation is a node, named by a 128-bit digest of its turns. A digest is
the exclusive or of one hash per turn and place, so it can be put together from parts of a conversation.

Sums over subtrees are rolled up in depth bands. A node is exploded only to its ancestors within its band
of ``BAND`` levels. The bands' top nodes form a smaller trie of the same kind, which is summed first in the
same way; its totals then reach the nodes between them. Rounds grow with the logarithm of the longest
conversation, and no row is exploded more than ``BAND`` times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.corpus import stored

BAND = 16
SLICE_TURNS = 4096  # turns of one conversation that a task reads together
IDS_AT_ONCE = 65_536


def number_turns(conversations: DataFrame) -> DataFrame:
    """The turns of ``conversations`` (conv_id, turn, role, text) with ``place``, from 1 in each conversation.

    Turns are in order of turn (null first), role and text; null role or text counts as empty. Rows without
    conv_id belong to no conversation and are left out. A long conversation is sorted by several tasks.
    """
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    parts = stored(rows.repartitionByRange("conv_id", "turn").withColumn("part", F.spark_partition_id()), "turns")
    in_part = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return parts.withColumn("at", F.row_number().over(in_part)).join(before, ["conv_id", "part"]).select(
        "conv_id", (F.col("at") + F.col("before")).alias("place"), "role", "text")


def _node(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node that each conversation passes at each depth: conv_id, depth, node, parent, n_chars (of the last turn)."""
    halves = [F.xxhash64(F.lit(half), "place", "role", F.lit(half), "text").alias(half) for half in ("a", "b")]
    marks = turns.select("conv_id", "place", F.floor(F.col("place") / SLICE_TURNS).alias("slice"), *halves,
                         F.char_length("text").cast("long").alias("n_chars"))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("conv_id", "slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    slices = marks.groupBy("conv_id", "slice").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", "slice", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"))
    passed = marks.select("*", *(F.bit_xor(c).over(so_far).alias(f"{c}_here") for c in "ab")).join(slices, ["conv_id", "slice"])
    node = [F.col(f"{c}_here").bitwiseXOR(F.col(f"{c}_before")) for c in "ab"]
    parent = [whole.bitwiseXOR(F.col(c)) for whole, c in zip(node, "ab")]
    zero = F.lit(0).cast("long")
    root = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", zero.alias("depth"), _node(zero, zero).alias("node"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"),
        zero.alias("n_chars"))
    return root.unionAll(passed.select("conv_id", F.col("place").cast("long"), _node(*node), _node(*parent), "n_chars"))


def _sums(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows.groupBy("node").agg(*(F.sum(c).alias(c) for c in names))


def sums_below(paths: DataFrame, values: DataFrame) -> DataFrame:
    """For every node with descendants, the sums of their ``values`` (node and numbers).

    ``paths`` has the conversations' nodes by depth: conv_id, depth, node, parent.
    """
    names = [c for c in values.columns if c != "node"]
    band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / BAND)).orderBy("depth").rowsBetween(
        Window.unboundedPreceding, 0)
    # From the top of the band to the parent.
    banded = stored(paths.where("depth > 0").select(
        "conv_id", "depth", "node", F.collect_list("parent").over(band).alias("above")), "trie-bands")
    nodes = banded.groupBy("node").agg(F.any_value("above").alias("above"), F.any_value("depth").alias("depth"))
    near = stored(_sums(nodes.join(values, "node").select(F.explode("above").alias("node"), *names), names), "trie-sums")
    at_top = F.col("depth") % BAND == 0
    if banded.where(at_top).isEmpty():
        return near
    tops = banded.where(at_top).select("conv_id", (F.col("depth") / BAND).cast("long").alias("depth"), "node",
                                       F.col("above")[0].alias("parent"))
    # What lies in the band below a top, then in all bands below it.
    top_nodes = tops.select("node").distinct().unionAll(tops.where("depth = 1").select("parent").distinct())
    own = stored(near.join(top_nodes, "node", "left_semi"), "trie-sums")
    whole = stored(_sums(own.unionByName(sums_below(tops, own)), names), "trie-sums")
    between = nodes.where(at_top).join(whole, "node").select(
        F.explode(F.slice("above", 2, BAND)).alias("node"), *names)
    others = near.join(top_nodes, "node", "left_anti")
    return stored(_sums(others.unionByName(between), names).unionByName(whole), "trie-sums")


def ends_digests(paths: DataFrame) -> DataFrame:
    """node, ends_sha256: SHA-256 of the ids of the conversations that end at it, ascending and joined by commas.

    Ids are joined in bounded groups first, and the groups hashed one after another.
    """
    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    groups = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("nth")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return pa.RecordBatch.from_arrays([pa.array([last[0]]), pa.array([last[1]]), pa.array([state.hexdigest()])],
                                              ["a", "b", "ends_sha256"])

        last, state = None, None
        for batch in batches:
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) == last:
                    state.update(b"," + ids.encode())
                    continue
                if last:
                    yield row()
                last, state = (a, b), hashlib.sha256(ids.encode())
        if last:
            yield row()

    ordered = groups.select("node.a", "node.b", "nth", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "nth")
    return ordered.select("a", "b", "ids").mapInArrow(digest, "a long, b long, ends_sha256 string").select(
        _node(F.col("a"), F.col("b")).alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation.

    ``turns`` has conv_id, place (from 1, without gaps), role and text; ``conversations`` lists all conv_ids,
    those without turns too, which belong to the root only. Columns:

    conv_id         the smallest conversation that begins so; with depth it names the node
    depth           turns in the beginning; 0 for the root
    parent_conv_id  conv_id of the node one turn shorter, null for the root
    n_convs         conversations that begin so
    n_children      nodes one turn longer
    n_leaves        nodes without children in the subtree, the node itself included
    saved_tokens    characters that the subtree would save if each beginning were stored once
    ends_sha256     digest of the conversations that end here, see :func:`ends_digests`

    Without conversations there is no root and the result is empty.
    """
    paths = stored(prefixes(turns, conversations), "trie-paths")
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.any_value("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.any_value("n_chars").alias("n_chars"))
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens")
    nodes = stored(nodes.join(children, "node", "left").select(
        "node", "conv_id", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), saved), "trie-nodes")
    below = sums_below(paths, nodes.select("node", "n_leaves", "saved_tokens")).select(
        "node", F.col("n_leaves").alias("leaves_below"), F.col("saved_tokens").alias("saved_below"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(below, "node", "left").join(ends_digests(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("n_leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
