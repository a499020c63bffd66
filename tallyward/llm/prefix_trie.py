"""Conversations as a trie of shared beginnings, built from digests of fixed-length blocks of turns.

Conversations are first grouped block by block: they meet in a group as long as everything up to the end of a block is
equal.  One member then stands for its group, with the group's size as its weight, so the turns of copies are never looked
at again.  Where all conversations that reach a block go through it alike, its turns are nodes as they are.  Only
inside blocks where siblings diverge are the turns of the representatives grouped one by one.

A beginning is known by its length and a 128-bit digest, the exclusive or of one digest per turn and position.  Such digests
add up in any order, so Spark combines them before it moves them.

Each node belongs to the smallest conversation id that passes through it, and a conversation owns its nodes from some
depth down to its end.  What lies below a node is therefore all that its members own, less what its
own conversation owns further up: one more pass over the groups sums any quantity over all subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm.frames import durable

BLOCK = 4
"""Turns in a block."""
HOT_SHARE = 1000
"""Nodes that have more than this part of all nodes as children are looked up by broadcast; there can be no more of them."""
NODE = ["depth", "p1", "p2"]


def _running(column: str, order: Window) -> Column:
    return F.bit_xor(column).over(order)


def _turn_digests(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv, pos, block, chars, x1, x2``: every turn by its place, with its digest and length instead of its text."""
    role, text = (F.coalesce(c, F.lit("")) for c in (role, text))
    placed = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).alias("turn"), F.length(text).cast("long").alias("chars"),
        *(F.xxhash64(F.lit(i), F.length(role), role, text).alias(f"h{i}") for i in (1, 2)))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    return placed.withColumn("pos", F.row_number().over(order)).select(
        "conv", "pos", F.floor((F.col("pos") - 1) / BLOCK).alias("block"), "chars",
        F.xxhash64("h1", "pos", "h2").alias("x1"), F.xxhash64("h2", "pos", "h1").alias("x2"))


def _block_ends(turns: DataFrame) -> DataFrame:
    """``conv, block, depth, p1, p2, q1, q2, is_last`` per block: the beginning up to its end (p) and its start (q)."""
    sums = turns.groupBy("conv", "block").agg(
        F.bit_xor("x1").alias("b1"), F.bit_xor("x2").alias("b2"), F.count(F.lit(1)).alias("n"))
    along = Window.partitionBy("conv").orderBy("block")
    return sums.select("conv", "block", "b1", "b2", (F.col("block") * BLOCK + F.col("n")).alias("depth"),
                       _running("b1", along).alias("p1"), _running("b2", along).alias("p2"),
                       F.lead("block").over(along).isNull().alias("is_last")) \
        .withColumn("q1", F.col("p1").bitwiseXOR(F.col("b1"))).withColumn("q2", F.col("p2").bitwiseXOR(F.col("b2"))).drop("b1", "b2")


def _representatives(turns: DataFrame, ends: DataFrame) -> DataFrame:
    """The turns of one conversation per group of equal beginnings, each with the digests of its node and parent.

    ``alone`` says that every conversation that reaches the block goes on through the same turns.
    """
    groups = durable(ends.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("members"),
        *(F.any_value(c).alias(c) for c in ("block", "q1", "q2"))).drop(*NODE))
    alone = groups.groupBy("block", "q1", "q2").agg(F.count(F.lit(1)).alias("n"), F.any_value("conv").alias("conv")) \
        .where("n = 1").select("conv", "block", F.lit(True).alias("alone"))
    along = Window.partitionBy("conv", "block").orderBy("pos")
    marked = groups.join(alone, ["conv", "block"], "left").withColumn("alone", F.coalesce("alone", F.lit(False)))
    return turns.join(marked, ["conv", "block"]).select(
        "conv", "block", "members", "alone", "chars", F.col("pos").cast("long").alias("depth"), "x1", "x2",
        _running("x1", along).bitwiseXOR(F.col("q1")).alias("p1"), _running("x2", along).bitwiseXOR(F.col("q2")).alias("p2")) \
        .withColumn("u1", F.col("p1").bitwiseXOR(F.col("x1"))).withColumn("u2", F.col("p2").bitwiseXOR(F.col("x2"))).drop("x1", "x2")


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """``depth, p1, p2, ends_sha256`` over the ascending ids of ``ends`` (``depth, p1, p2, conv``).

    Ids are sorted and joined into long strings all over the cluster.  A digest has to read these in order, so
    one task streams them, however many conversations end at a node.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: dict[tuple, list[int]] = {}
            for *node, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(tuple(node), []).append(conv)
            yield _batch([(*node, ids[0], ",".join(map(str, ids))) for node, ids in runs.items()], [*NODE, "conv", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for *node, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == current:
                    state.update(b",")
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield _batch(done, [*NODE, "ends_sha256"])
        if current:
            yield _batch([(*current, state.hexdigest())], [*NODE, "ends_sha256"])

    order, node = [*NODE, "conv"], "depth long, p1 long, p2 long"
    joined = ends.select(order).repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(join_ids, f"{node}, conv long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(digest, f"{node}, ends_sha256 string")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.string() if name in ("ids", "ends_sha256") else pa.int64())
         for c, name in zip(columns, names, strict=True)], names=names)


def _with_parents(nodes: DataFrame, total: int) -> DataFrame:
    """``nodes`` with ``parent_conv_id``; the few nodes with very many children are broadcast to them."""
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
                           F.col("p1").alias("u1"), F.col("p2").alias("u2"),
                           (F.col("n_children") * HOT_SHARE > total).alias("hot"))
    up = ["depth", "u1", "u2"]
    met = nodes.join(F.broadcast(parents.where("hot").drop("hot")), up, "left")
    found = (F.col("depth") == 0) | F.col("parent_conv_id").isNotNull()
    return met.where(found).unionByName(
        met.where(~found).drop("parent_conv_id").join(parents.where("NOT hot").drop("hot"), up))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0) down.

    ``conv_id`` is the smallest id of the ``n_convs`` conversations that begin so; with ``depth`` it names the node.
    ``parent_conv_id`` names the node one turn shorter, null at the root.  ``n_leaves`` counts the nodes without
    children at or below the node.  ``saved_tokens`` is what a cache of prefixes saves there: the characters of each node's
    last text, once for every conversation but the first.  ``ends_sha256`` is the SHA-256 of the comma-joined ascending ids
    of the conversations that end at the node.

    Turns are taken by number, nulls first; equal numbers follow a fixed order by content.  Null roles and texts are empty.
    ``conversations`` may add ids that have no turns.  Turns without a conversation id belong to none and are left
    out.  Without any conversation there is no node.  One conversation's turns are sorted in one task, on disk if need
    be, without their texts.
    """
    steps = durable(_turn_digests(turns, conversation, turn, role, text))
    ends = durable(_block_ends(steps))
    reached = ends.where("is_last").select("conv", *NODE)
    if conversations is not None:
        ids = conversations.select(F.col(conversation).cast("long").alias("conv")).where("conv IS NOT NULL").distinct()
        nothing = F.lit(0).cast("long")
        reached = durable(reached.unionByName(ids.join(reached, "conv", "left_anti").select(
            "conv", *(nothing.alias(c) for c in NODE))))
    first, count = reached.agg(F.min("conv"), F.count(F.lit(1))).first()
    paths = durable(_representatives(steps, ends))

    root = turns.sparkSession.range(1 if count else 0).select(
        F.lit(first).cast("long").alias("conv_id"), F.lit(count).alias("n_convs"),
        *(F.lit(0).cast("long").alias(c) for c in ("chars", *NODE, "u1", "u2")))
    once = paths.where("alone").select(F.col("conv").alias("conv_id"), F.col("members").alias("n_convs"), "chars",
                                       *NODE, "u1", "u2")
    merged = paths.where("NOT alone").groupBy(*NODE).agg(
        F.min("conv").alias("conv_id"), F.sum("members").alias("n_convs"),
        *(F.any_value(c).alias(c) for c in ("chars", "u1", "u2")))
    nodes = durable(root.unionByName(once).unionByName(merged))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("u1").alias("p1"),
                                                F.col("u2").alias("p2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = durable(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                    .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
                    .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")))

    owned = durable(nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")))
    sums = [F.sum("leaf").alias("leaf_sum"), F.sum("saved").alias("saved_sum")]
    by_group = ends.join(owned, "conv", "left").groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.any_value("block").alias("block"), *sums).drop(*NODE)
    below = paths.join(by_group, ["conv", "block"])
    columns = [*NODE, "leaf_sum", "saved_sum"]
    below = below.where("alone").select(columns).unionByName(below.where("NOT alone").groupBy(*NODE).agg(
        F.sum("leaf_sum").alias("leaf_sum"), F.sum("saved_sum").alias("saved_sum"))).unionByName(
        owned.agg(*sums).where("leaf_sum IS NOT NULL").select(*(F.lit(0).cast("long").alias(c) for c in NODE), *columns[3:]))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    rest = lambda total, own: (F.coalesce(total, F.lit(0)) - F.coalesce(F.sum(own).over(above), F.lit(0))).cast("long")
    full = nodes.join(below, NODE).join(_digests_of_ends(reached), NODE, "left") \
        .withColumn("n_leaves", rest("leaf_sum", "leaf")).withColumn("saved_tokens", rest("saved_sum", "saved"))
    return _with_parents(durable(full), nodes.count()).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
