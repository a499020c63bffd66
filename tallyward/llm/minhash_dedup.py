"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard verification.

A first permutation scatters a document's shingle hashes over the 32-bit circle; a second one, shifted
along the circle once per coordinate, gives the whole signature.  Documents that agree in one band of
the signature are candidates.  Each link is confirmed on the full shingle sets.

Only groups are wanted, not all pairs in them.  Documents with equal sets are first reduced to one.  Each
bucket then compares its members with one hub, which joins most of a group by as many comparisons as it has
members.  Documents that share a long passage but little else also meet in buckets, where no hub joins them.  What is
still apart therefore meets again by its rarest shingles: two sets that overlap enough must have one of these in common.
Where many meet, tasks hold their sets and look up all partners of a document at once; only links leave a
task, one for each group that a document touches.

Before any full set moves, two numbers tell most unlike pairs apart where they meet: a few bits of every signature
coordinate, and how many of a document's shingles any other document has.  The latter bounds every overlap, and
makes the best hub: the document with the fewest shingles of its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.llm.components import components
from tallyward.llm.frames import durable, free_name
from tallyward.llm.shingles import mix, shingle_hashes
from tallyward.sources.tables import read_table

MISSED_BANDS, MISSED_MARKS = 3.4e-8, 1e-7
"""Highest probabilities that a pair just similar enough shares no band, or differs in too many marks."""
MARKED = 64
"""Coordinates that travel along as 4 bits each."""
BLOCK = 1 << 16
"""Shingles whose signatures are computed at a time."""
TASK_LOAD, SET_COST = 1 << 20, 1000
"""Shingles compared in one task; every set counts as 1000 more, which also bounds the number of pairs."""
OUTPUT = ["n_shingles", "component_id", "kept"]
MANY = 32
"""Buckets with more members than this are not compared by pairs."""


def banding(percent: float) -> tuple[int, int]:
    """How many bands find pairs that overlap by ``percent``, and the coordinates in each; 24 of 3 from 80 on."""
    rows = 3 if percent >= 70 else 2 if percent >= 40 else 1
    return math.ceil(math.log(MISSED_BANDS) / math.log1p(-(min(percent, 80) / 100) ** rows)), rows


def most_apart(percent: float) -> int:
    """In how many of :data:`MARKED` marks pairs that overlap by ``percent`` may differ; 30 of 64 from 80 on."""
    differs = (1 - min(percent, 80) / 100) * 15 / 16
    beyond, most = 0.0, MARKED
    while most:
        beyond += math.comb(MARKED, most) * differs ** most * (1 - differs) ** (MARKED - most)
        if beyond > MISSED_MARKS:
            break
        most -= 1
    return most


def circle(hashes: np.ndarray) -> np.ndarray:
    """The first permutation: shingle hashes as points on the 32-bit circle."""
    return (mix(hashes ^ np.uint64(0x5DEECE66D)) >> np.uint64(32)).astype(np.uint32)


def signatures(points: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates per document; ``starts`` is where each document's points begin.

    Coordinate k is the least value of one fixed permutation over the points moved on by k steps.
    """
    out = np.empty((len(starts), size), dtype=np.uint32)
    for k in range(size):
        moved = points + np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF)
        moved ^= moved >> np.uint32(16)
        moved *= np.uint32(0x85EBCA6B)
        moved ^= moved >> np.uint32(13)
        moved *= np.uint32(0xC2B2AE35)
        moved ^= moved >> np.uint32(16)
        out[:, k] = np.minimum.reduceat(moved, starts)
    return out


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band and document; keys of different bands differ."""
    parts = signature[:, :bands * rows].reshape(len(signature), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for row in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row])
    return keys.view(np.int64)


def marks(signature: np.ndarray) -> np.ndarray:
    """The low 4 bits of every coordinate, 16 coordinates to a 64-bit number."""
    low = (signature & np.uint32(15)).astype(np.uint64).reshape(len(signature), -1, 16)
    return np.bitwise_or.reduce(low << np.arange(0, 64, 4, dtype=np.uint64), axis=2).view(np.int64)


def sketches(df: DataFrame, key: str, text: str, words: int, percent: float) -> DataFrame:
    """``id, n_shingles, set_key, bands, marks`` per row; the last three are null without shingles."""
    n_bands, rows = banding(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands, low_bits = [], [], [], []
            waiting: list[np.ndarray] = []

            def finish() -> None:
                if waiting:
                    starts = np.cumsum([0, *map(len, waiting[:-1])])
                    signature = signatures(circle(np.concatenate(waiting)), starts, max(MARKED, n_bands * rows))
                    bands.extend(band_keys(signature, n_bands, rows))
                    low_bits.extend(marks(signature[:, :MARKED]))
                    waiting.clear()

            for value in batch.column(1):
                grams = shingle_hashes(value.as_py(), words)
                counts.append(len(grams))
                keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                if len(grams):
                    waiting.append(grams)
                    if sum(map(len, waiting)) >= BLOCK:
                        finish()
            finish()
            found, bits = iter(bands), iter(low_bits)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array([next(found) if n else None for n in counts], pa.list_(pa.int64())),
                 pa.array([next(bits) if n else None for n in counts], pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_key", "bands", "marks"])

    return df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        sketch, "id long, n_shingles long, set_key binary, bands array<long>, marks array<long>")


def shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """``id, grams``: the full shingle set of each row as packed sorted hashes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingle_hashes(t.as_py(), words).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())], names=["id", "grams"])

    return texts.select("id", "text").mapInArrow(pack, "id long, grams binary")


def rare_shingles(sets: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``id, common, gram`` for the rarest shingles of each set, among those that other sets have too.

    Two sets that overlap by ``percent`` of their union share ``percent`` of either one.  In an order of all shingles from
    rare to frequent, the first one they share therefore comes early in both, and only these early ones are
    returned.  ``common`` is how many shingles of the set occur elsewhere; a set with too few has no rows.  ``sizes`` has
    ``id, n_shingles``.  Shingles are compared by 32 bits of their hash, which may add rows but takes none away.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, packed in zip(*batch.columns, strict=True):
                grams = np.frombuffer(packed.as_buffer(), dtype=np.uint64).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_pydict({"id": np.full(len(grams), own.as_py()), "gram": grams})

    grams = sets.mapInArrow(spread, "id long, gram int")
    # How often a shingle occurs and which one it is, in one number that orders them from rare to frequent.
    rank = (F.shiftleft("n", 32) + F.col("gram") + F.lit(1 << 31)).alias("rank")
    repeated = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram", rank)
    own = Window.partitionBy("id")
    placed = grams.join(repeated, "gram").select("id", "rank").select(
        "id", F.col("rank").alias("gram"), F.rank().over(own.orderBy("rank")).alias("place"),
        F.count(F.lit(1)).over(own).alias("common"))
    last = F.col("common") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    return placed.join(sizes, "id").where(F.col("place") <= last).select("id", "common", "gram")


def apart(one: str, two: str) -> Column:
    """In how many of their coordinates two signatures' marks differ."""
    total = F.lit(0)
    for word in range(MARKED // 16):
        bits = F.col(one)[word].bitwiseXOR(F.col(two)[word])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2)).bitwiseAND(F.lit(0x1111111111111111))
        total = total + F.bit_count(bits)
    return total


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose full shingle sets overlap by ``percent`` of their union or more.

    ``pairs`` has ``bucket, a, b, n``, with ``n`` about the size of both sets; ``sets`` has ``id, grams``.  Pairs
    of one bucket are compared together, so each set moves once for many pairs.  A bucket with
    more sets than fit in a task is cut into parts, and every two parts meet in a task of their own.
    """
    def compare(wanted: pa.Table, sets: pa.Table) -> pa.Table:
        packed = sets.column("grams").combine_chunks()
        grams = {i: np.frombuffer(g.as_buffer(), dtype=np.uint64)
                 for i, g in zip(sets.column("id").to_pylist(), packed, strict=True)}
        keep = []
        for a, b in zip(wanted.column("a").to_pylist(), wanted.column("b").to_pylist(), strict=True):
            few, many = sorted((grams[a], grams[b]), key=len)
            at = np.minimum(many.searchsorted(few), len(many) - 1)
            common = int(np.count_nonzero(many[at] == few))
            keep.append(100 * common >= percent * (len(few) + len(many) - common))
        return wanted.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = durable(pairs)
    both = F.explode(F.array("a", "b")).alias("id")
    loads = pairs.select("bucket", both, "n").groupBy("bucket", "id").agg(F.max("n").alias("n")) \
        .groupBy("bucket").agg(F.sum(F.col("n") + SET_COST).alias("load"))
    tasks = (loads.agg(F.sum("load")).first()[0] or 0) // TASK_LOAD + 1
    parts = loads.select("bucket", F.pmod(F.xxhash64("bucket"), F.lit(tasks)).alias("task"),
                         F.ceil(F.col("load") / TASK_LOAD).alias("parts"))
    part_a, part_b = (F.pmod(F.xxhash64(side), F.col("parts")) for side in ("a", "b"))
    placed = pairs.join(parts, "bucket").select(
        "a", "b", "task", F.least(part_a, part_b).alias("low"), F.greatest(part_a, part_b).alias("high"))
    place = ["task", "low", "high"]
    needed = durable(placed.select(*place, both).distinct())
    return placed.groupBy(*place).cogroup(needed.join(sets, "id").groupBy(*place)).applyInArrow(
        compare, "a long, b long")


def _still_apart(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The rows of ``members`` whose bucket holds several groups, with their ``label``.

    ``main`` is the bucket's largest group, ``largest`` its size, and ``total`` the number of members.
    """
    if groups is None:
        labelled = members.withColumn("label", F.col("id"))
    else:
        labelled = members.join(groups.withColumnRenamed("node", "id"), "id", "left") \
            .withColumn("label", F.coalesce("component", "id")).drop("component")
    parts = labelled.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    split = parts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("labels"), F.sum("n").alias("total"), F.max(F.struct("n", "label")).alias("main")) \
        .where("labels > 1").select("bucket", "total", F.col("main.n").alias("largest"), F.col("main.label").alias("main"))
    return labelled.join(split, "bucket")


def _alike_pairs(members: DataFrame, one: DataFrame, percent: int) -> DataFrame:
    """``a, b, bucket, n`` for members that may overlap enough with a row of ``one`` in their bucket, of another group."""
    other = members.select("bucket", F.col("id").alias("b"), F.col("n_shingles").alias("n_b"),
                           F.col("common").alias("common_b"), F.col("label").alias("label_b"),
                           F.col("marks").alias("marks_b"))
    overlap = F.least("common", "common_b")
    alike = (overlap * 100 >= (F.col("n_shingles") + F.col("n_b") - overlap) * percent) \
        & (apart("marks", "marks_b") <= most_apart(percent))
    return other.join(one, "bucket").where((F.col("label") != F.col("label_b")) & alike) \
        .groupBy(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")) \
        .agg(F.min("bucket").alias("bucket"), F.max("n_b").alias("n"))


def links_among_many(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b`` links between the groups of large buckets: at least one for every two groups that have any.

    ``members`` are rows of :func:`_still_apart`.  Those outside their bucket's largest group ask for partners among all
    members.  Buckets with the same large group count as one, since they hold mostly the same members.  A bucket that does
    not fit in a task is cut into parts of those who ask and parts of those who answer, which all meet.
    """
    def look_up(table: pa.Table) -> pa.Table:
        ids, labels, asks = (table.column(c).to_numpy() for c in ("id", "label", "asks"))
        grams = [np.frombuffer(g.as_buffer(), dtype=np.uint64) for g in table.column("grams").combine_chunks()]
        sizes = np.array([len(g) for g in grams])
        values, places = np.unique(np.concatenate(grams), return_inverse=True)
        holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(places, kind="stable")]
        counts = np.bincount(places, minlength=len(values))
        first, own_end, links = np.cumsum(counts) - counts, np.cumsum(sizes), []
        for row in np.flatnonzero(asks):
            own = places[own_end[row] - sizes[row]:own_end[row]]
            n = counts[own]
            met = holders[np.repeat(first[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            common = np.bincount(met, minlength=len(ids))
            found = np.flatnonzero((100 * common >= percent * (sizes + sizes[row] - common)) & (labels != labels[row]))
            links += [(ids[row], ids[found[i]]) for i in np.unique(labels[found], return_index=True)[1]]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    group = F.when(F.col("largest") > MANY, F.xxhash64("main")).otherwise(F.col("bucket"))
    rows = durable(members.select(group.alias("bucket"), "id", "label", "n_shingles", (F.col("label") != F.col("main"))
                                  .alias("asks")).dropDuplicates(["bucket", "id"]))
    cost = F.col("n_shingles") + SET_COST
    loads = rows.groupBy("bucket").agg(F.sum(cost).alias("load"), F.sum(F.when(F.col("asks"), cost)).alias("asking"))
    tasks = (loads.agg(F.sum("load")).first()[0] or 0) // TASK_LOAD + 1
    parts = loads.select("bucket", F.pmod(F.xxhash64("bucket"), F.lit(tasks)).alias("task"),
                         F.ceil(F.col("load") / TASK_LOAD).alias("answers"), F.ceil(F.col("asking") / TASK_LOAD).alias("askers"))
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    place = ["task", "asker", "answer"]
    both = rows.join(parts, "bucket")
    asking = both.where("asks").select("id", "label", "asks", "task", F.explode(own("askers")).alias("asker"), "answers") \
        .select("id", "label", "asks", "task", "asker", F.explode(every("answers")).alias("answer"))
    answering = both.select("id", "label", F.lit(False).alias("asks"), "task", F.explode(own("answers")).alias("answer"), "askers") \
        .select("id", "label", "asks", "task", F.explode(every("askers")).alias("asker"), "answer")
    placed = asking.unionByName(answering).groupBy(*place, "id", "label").agg(F.max("asks").alias("asks"))
    return placed.join(sets, "id").groupBy(*place).applyInArrow(look_up, "a long, b long")


def linked_groups(bands: DataFrame, rare: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """``node, component`` of all documents with a link.

    ``bands`` and ``rare`` hold ``bucket, id, n_shingles, common, marks``: documents that share a band, and the same
    documents by their rarest shingles.
    """
    left = durable(_still_apart(bands, None))
    best = F.struct((-F.col("common") / F.col("n_shingles")).alias("own"), F.xxhash64("id").alias("h"),
                    "id", "n_shingles", "common", "label", "marks")
    hubs = left.groupBy("bucket").agg(F.min(best).alias("hub")).select("bucket", "hub.*").drop("own", "h")
    links = durable(confirmed(_alike_pairs(left, hubs, percent), sets, percent))
    groups = None if links.isEmpty() else components(links)
    left = durable(_still_apart(rare.join(left.select("id").distinct(), "id", "left_semi"), groups))
    few, many = left.where(F.col("total") <= MANY), left.where(F.col("total") > MANY)
    pairs = _alike_pairs(few, few.where("label <> main").select("bucket", "id", "n_shingles", "common", "label", "marks"), percent)
    more = durable(confirmed(pairs, sets, percent).unionByName(links_among_many(many, sets, percent)))
    return groups if more.isEmpty() else components(links.unionByName(more))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``key, n_shingles, component_id, kept`` for every row of ``df``.

    Two documents are linked when their sets of distinct ``words``-word shingles overlap by ``percent``
    of the union or more; ``percent`` is above 0 and at most 100, and low values cost more comparisons.
    ``component_id`` is the smallest id reachable over links, and the document that
    bears it is kept.  Documents without a word are linked with nothing; shorter ones than a shingle
    are one shingle.  Ids must be unique: rows that repeat an id are one document, and rows without an id are
    never kept.  A key column named like an output comes back as ``key``.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    sketch = durable(sketches(df, key, text, words, percent))
    classes = durable(sketch.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(F.min("id").alias("first_id")))
    distinct = sketch.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
    spread = distinct.select("id", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("bucket")
    met = durable(spread.join(shared, "bucket", "left_semi"))
    ids = met.select("id").distinct()
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = durable(shingle_sets(texts.join(ids.hint("shuffle_hash"), "id", "left_semi"), words))
    sizes = distinct.select("id", "n_shingles", "marks")
    rare = durable(rare_shingles(sets, sizes.select("id", "n_shingles"), percent))
    known = durable(rare.groupBy("id").agg(F.any_value("common").alias("common")).join(sizes, "id"))
    groups = linked_groups(met.join(known, "id"), rare.select("id", F.col("gram").cast("long").alias("bucket"))
                           .join(known, "id"), sets, percent)
    result = sketch.select("id", "n_shingles", "set_key")
    if groups is None:
        named = classes.withColumn("component", F.col("first_id"))
    else:
        named = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left") \
            .withColumn("component", F.coalesce("component", "first_id"))
    component = F.coalesce("component", "id")
    return result.join(named.select("set_key", "component"), "set_key", "left").select(
        F.col("id").alias(free_name(key, OUTPUT)), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"), words=4)
