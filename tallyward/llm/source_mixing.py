"""Mixing sources to target weights, with a limit on how often any document repeats.

The mix has as many words as the table.  Every source gets its share by weight, but never more than a few times its
own size: like water in basins of limited height, what one source cannot hold flows to the others by weight, until
no source is above its limit.  A source that needs 2.3 times its words gives every document twice, and then documents in
a seeded order until the rest is reached.  The document at that edge is cut, so a source meets its
target to the word.

Sources of any size are handled alike.  The edge is found from sums per range of the seeded order, so no task sees
all documents of a source.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.llm.frames import durable, other_columns
from tallyward.sources.tables import read_table

MOST_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
OUTPUT = ["source_size", "target", "copies", "cut_words"]


def word_count(text: str) -> Column:
    """Words of a text, as runs free of ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(df: DataFrame, source: str, weights: list[float]) -> DataFrame:
    """``source, weight`` for the sources of ``df`` by code point, null last, taking ``weights`` in turn."""
    place = F.monotonically_increasing_id()  # the task in its upper bits, the row within the task below
    ordered = durable(df.select(F.col(source).alias("source")).distinct().orderBy(F.asc_nulls_last("source")).select(
        "source", F.shiftright(place, 33).alias("task"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("row")))
    before = ordered.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(
        Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    turn = (F.col("before") + F.col("row")) % len(weights)
    return ordered.join(before, "task").select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double").alias("weight"))


def fill_targets(sources: DataFrame, most: float = MOST_EPOCHS) -> DataFrame:
    """``sources`` (``source, weight, source_size``) with ``target``, the words that each gives to the mix.

    The water level is the number of words per unit of weight.  It rises as sources reach their limit and ends when no
    further one does.  A source without a positive weight gives nothing, and if the others cannot hold all
    words, each gives its limit.
    """
    limit, weight = F.col("source_size") * most, F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    level, full = 0.0, None
    while True:
        is_full = limit <= weight * F.lit(level)
        row = sources.agg(F.sum("source_size"), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, weight)),
                          F.count(F.when(is_full, 1))).first()
        total, held, open_weight, count = (x or 0 for x in row)
        if count == full or not open_weight:
            break
        full, level = count, (total - held) / open_weight
    if not open_weight:  # every source with a weight is at its limit
        return sources.withColumn("target", F.when(weight > 0, limit).otherwise(0.0).cast("double"))
    return sources.withColumn("target", F.least(limit.cast("double"), weight * F.lit(level)))


def _with_edges(plan: DataFrame, sizes: DataFrame) -> DataFrame:
    """``plan`` with ``edge, room, edge_size``: where in the seeded order a source's last, partial round ends.

    Two passes narrow the edge down to one of 2**32 places, each by sums over at most 2**16 ranges.  ``room`` is what the
    documents at that place may still give, and ``edge_size`` what they have.
    """
    edges = plan.where("rest > 0").select(F.col("source").alias("owner"), F.col("rest").alias("room"),
                                          F.lit(0).cast("long").alias("edge"))
    for bits in (16, 0):
        place = F.shiftright("mark", bits)
        above = F.lit(True) if bits else F.shiftright("mark", 16) == F.col("edge")
        sums = sizes.join(edges.select("owner", "edge"), F.col("source").eqNullSafe(F.col("owner")) & above) \
            .groupBy("owner", place.alias("place")).agg(F.sum("size").alias("edge_size"))
        until = F.sum("edge_size").over(Window.partitionBy("owner").orderBy("place"))
        ranges = sums.withColumn("before", until - F.col("edge_size")).withColumnRenamed("owner", "source")
        edges = durable(edges.select("owner", "room").join(ranges, F.col("source").eqNullSafe(F.col("owner"))).where(
            (F.col("before") < F.col("room")) & (F.col("room") <= F.col("before") + F.col("edge_size")))
            .select("owner", (F.col("room") - F.col("before")).alias("room"), F.col("place").alias("edge"), "edge_size"))
    return plan.join(edges, F.col("source").eqNullSafe(F.col("owner")), "left").drop("owner")


def mix_sources(df: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
                most: float = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """``df`` with ``source_size``, ``target`` of the source, and each document's ``copies`` and ``cut_words``.

    ``copies`` counts whole repetitions; ``cut_words`` is how many words a further, cut repetition has.  ``size`` names
    the column with a document's words (null: 0) and ``weights`` has one row ``source, weight`` per source, null being a
    source like any other.  Sources without a weight give nothing.  ``df`` is read four times, so store it
    first if it is costly.  The same ids and ``seed`` give the same mix.  Rows with equal ids stand at one place of the
    order; if a source's edge falls there, each gives an equal part.  Columns of ``df`` named like an output
    are replaced.
    """
    mark = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 32) - 1))
    sizes = df.select(F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                      mark.alias("mark"))
    known = weights.select(F.col("source").alias("owner"), "weight")
    totals = durable(sizes.groupBy("source").agg(F.sum("size").alias("source_size")).join(
        known, F.col("source").eqNullSafe(F.col("owner")), "left").drop("owner"))
    target = F.col("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    plan = fill_targets(totals, most).withColumn("epochs", epochs).withColumn(
        "rest", F.round(target - F.col("epochs") * F.col("source_size")).cast("long"))
    plan = durable(_with_edges(plan, sizes)).select(F.struct("*").alias("_plan"))
    own, at = F.coalesce(size, F.lit(0)).cast("long"), F.col("_plan.edge")
    extra = F.coalesce((mark < at).cast("int"), F.lit(0))
    cut = F.when(mark == at, F.expr(f"bigint(coalesce(`{size}`, 0)) * _plan.room div _plan.edge_size")).otherwise(0)
    whole = F.when((cut == own) & (own > 0), 1).otherwise(0)  # the edge can fall on a document's end
    rows = df.join(plan, F.col(source).eqNullSafe(F.col("_plan.source")))
    return rows.select(*other_columns(df, OUTPUT), "_plan.source_size", "_plan.target",
                       (F.col("_plan.epochs") + extra + whole).cast("int").alias("copies"),
                       F.when(whole == 1, 0).otherwise(cut).cast("long").alias("cut_words"))


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """One row per repetition of a document in the mix, the last one's ``text`` being cut if it must be."""
    word = re.compile(WORD)

    @F.pandas_udf("string")
    def first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([next(m.end() for i, m in enumerate(word.finditer(t), 1) if i == n) if n else 0
                          for t, n in zip(texts, counts, strict=True)], dtype="int").combine(texts, lambda n, t: t[:n])

    columns = other_columns(mixed, ["copies", "cut_words", text])
    whole = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    cut = mixed.where("cut_words > 0").withColumn(text, first_words(text, "cut_words"))
    return whole.select(*columns, text).unionByName(cut.select(*columns, text))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    documents = read_table(spark, folder, "documents")
    sized = durable(documents.select("doc_id", "source", word_count("text").alias("size")))
    mixed = mix_sources(sized, repeating_weights(sized, "source", [5, 2, 1]))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size") + F.col("cut_words")).alias("taken"))
