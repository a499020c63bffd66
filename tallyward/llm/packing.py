"""Packing tokenised documents into as few fixed-size sequences as possible.

Documents longer than a sequence are cut into full pieces; what is left over is packed with the shorter
documents by bulk-synchronous best fit.  Each round sorts documents and gaps by size over the whole
cluster and sweeps them from the largest down: a document takes the smallest gap seen so far that no other took.
Seen as brackets, gaps open and documents close, and a document's gap is the last one opened at its depth.  Depths
are running counts, so the sweep needs no single reader: tasks count their own range, and the ranges' totals are
added.  Then what is left of each sequence becomes one gap again, new sequences open for what fits nowhere, and the
next round starts.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.llm.frames import durable, free_name
from tallyward.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
OUTPUT = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
SPECIAL = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The pattern by which the byte-level vocabulary splits text into words."""


def read_vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Token ids of the byte-level vocabulary in ``folder`` (by default the one TOKENIZER_DIR names).

    The file writes every byte as a character: printable ones as themselves, the others from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return {bytes(map(byte.get, token)): i for token, i in vocabulary.items() if token != SPECIAL}


def encoder(vocabulary: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=vocabulary,
                             special_tokens={SPECIAL: len(vocabulary)})


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a whole text (null: none) and the end id."""
    ids = encoding.encode(text, allowed_special="all") if text and SPECIAL in text \
        else encoding.encode_ordinary(text or "")
    ids.append(END_ID)
    return np.frombuffer(array("I", ids), dtype=np.uint32).astype("<u4", copy=False)


def cuts(length: int, capacity: int) -> list[int]:
    """Where a document's pieces begin, and its end: full pieces after a first one that may be shorter."""
    first = length % capacity or capacity
    return [0, *range(first, length + 1, capacity)]


def tokenised_pieces(df: DataFrame, key: str, text: str, capacity: int = CAPACITY,
                     vocabulary: dict[bytes, int] | None = None) -> DataFrame:
    """``key, piece, start, length, ids_crc32`` for every piece of every row's text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(shared.value)
        for batch in batches:
            rows, origin = [], []
            for i, value in enumerate(batch.column(1)):
                ids = encode(encoding, value.as_py())
                edges = cuts(len(ids), capacity)
                rows += [(piece, a, b - a, zlib.crc32(ids[a:b])) for piece, (a, b) in
                         enumerate(zip(edges, edges[1:], strict=False))]
                origin += [i] * (len(edges) - 1)
            piece, start, length, crc = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(origin, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(c, pa.int64()) for c in (start, length, crc))],
                names=["key", "piece", "start", "length", "ids_crc32"])

    kind = df.select(key).schema[0].dataType.simpleString()
    return df.select(key, text).mapInArrow(
        tokenise, f"key {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("key", free_name(key, OUTPUT))


def _depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task's number and, for each row, gaps less documents so far in the task."""
    part, depth = TaskContext.get().partitionId(), 0
    for batch in batches:
        running = np.cumsum(1 - 2 * batch.column("is_item").to_numpy()) + depth
        depth = int(running[-1]) if len(running) else depth
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(running), part), pa.int32()), pa.array(running, pa.int64())],
            names=[*batch.schema.names, "part", "depth"])


def sweep(entries: DataFrame) -> DataFrame:
    """One round over ``size, is_item, id, at`` rows, ``is_item`` being 0 for gaps and 1 for items.

    Adds ``other_size, other_id`` of the partner, both null for rows without one.  A gap and an
    item are partners if the item is next after the gap at the same depth, which is the best fit.
    """
    order = [F.desc("size"), F.asc("is_item"), F.asc("id"), F.asc("at")]
    counted = durable(entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _depths, "size long, is_item int, id long, at long, part int, depth long"))
    # One row per task: how deep the tasks before it end.
    ends = counted.groupBy("part").agg(F.sum(1 - 2 * F.col("is_item")).alias("net")).withColumn(
        "before", F.sum("net").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    placed = counted.join(F.broadcast(ends.select("part", F.coalesce("before", F.lit(0)).alias("before"))), "part") \
        .withColumn("level", F.col("depth") + F.col("before") + F.col("is_item"))
    # Each size crosses a level at most twice, so a level has few rows whatever the input.
    along = Window.partitionBy("level").orderBy(*order)
    partner = F.struct("is_item", "size", "id")
    near = F.when(F.col("is_item") == 0, F.lead(partner).over(along)).otherwise(F.lag(partner).over(along))
    matched = placed.withColumn("near", near).withColumn(
        "near", F.when(F.col("near.is_item") != F.col("is_item"), F.col("near")))
    return durable(matched.select("size", "is_item", "id", "at", F.col("near.size").alias("other_size"),
                                  F.col("near.id").alias("other_id")))


def best_fit(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``id, sequence_id`` for ``id, size`` items of 1 to ``capacity`` units; ids are unique longs.

    The first round opens as many sequences as the total size needs.  Later, gaps that could hold the largest
    remaining item several times are split, so one round fills them; ``at`` tells the parts of a gap apart.  What
    the parts have left is joined again after the round, so no space is lost to items that fit their sum.
    """
    spark = items.sparkSession
    fresh = lambda first, n: spark.range(first, first + n).select(
        F.lit(capacity).cast("long").alias("size"), F.lit(0).alias("is_item"), "id", F.lit(0).cast("long").alias("at"))
    waiting = items.select(F.col("size").cast("long").alias("size"), F.lit(1).alias("is_item"), "id",
                           F.lit(0).cast("long").alias("at"))
    total = waiting.agg(F.sum("size")).first()[0] or 0
    used = math.ceil(total / capacity)
    gaps, done = fresh(0, used), []
    while total:
        result = sweep(waiting.unionByName(gaps))
        item, taken = F.col("is_item") == 1, F.col("other_id").isNotNull()
        done.append(result.where(item & taken).select("id", F.col("other_id").alias("sequence_id")))
        waiting = result.where(item & ~taken).select("size", "is_item", "id", "at")
        left = F.sum(F.col("size") - F.coalesce("other_size", F.lit(0)))
        gaps = result.where(~item).groupBy("id").agg(left.alias("size")).where(F.col("size") > 0).select(
            "size", F.lit(0).alias("is_item"), "id", F.lit(0).cast("long").alias("at"))
        free, widest = gaps.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
        total, largest, homeless = waiting.agg(
            F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0)),
            F.coalesce(F.sum(F.when(F.col("size") > widest, F.col("size"))), F.lit(0))).first()
        if total:
            extra = max(math.ceil(homeless / capacity), math.ceil((total - free) / capacity), 0)
            gaps = _split(gaps.unionByName(fresh(used, extra)), largest)
            used += extra
    empty = spark.range(0).select("id", F.lit(0).cast("long").alias("sequence_id"))
    for part in done:
        empty = empty.unionByName(part)
    return empty


def _split(gaps: DataFrame, largest: int) -> DataFrame:
    """Gaps cut into parts of ``largest`` units each, the last part keeping the rest."""
    parts = F.greatest(F.floor(F.col("size") / largest), F.lit(1))
    cut = gaps.withColumn("parts", parts).withColumn("k", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
    size = F.when(F.col("k") < F.col("parts") - 1, F.lit(largest)).otherwise(F.col("size") - F.col("k") * largest)
    return cut.select(size.cast("long").alias("size"), "is_item", "id",
                      F.col("k").cast("long").alias("at"))


def pack(df: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
         vocabulary: dict[bytes, int] | None = None) -> DataFrame:
    """Every piece of every row with its place: ``sequence_id`` and ``offset``, gapless from 0.

    Also returns ``key, piece, start, length, ids_crc32``.  Null and empty texts are one token, the end
    id.  Repeated rows are packed each on their own; null keys are kept.  A key column named like an output comes
    back as ``key``.
    """
    name = free_name(key, OUTPUT)
    pieces = durable(tokenised_pieces(df, key, text, capacity, vocabulary)
                     .withColumn("_id", F.monotonically_increasing_id()))
    places = best_fit(pieces.where(F.col("length") < capacity).select(F.col("_id").alias("id"),
                                                                      F.col("length").alias("size")), capacity)
    inside = Window.partitionBy("sequence_id").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    short = pieces.join(places.withColumnRenamed("id", "_id"), "_id").withColumn(
        "offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    # Full pieces have a sequence to themselves, numbered below zero.
    full = pieces.where(F.col("length") == capacity).withColumn("sequence_id", -1 - F.col("_id")) \
        .withColumn("offset", F.lit(0).cast("long"))
    columns = [name, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return short.select(columns).unionByName(full.select(columns))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack(read_table(spark, folder, "documents").select("doc_id", "text"))
