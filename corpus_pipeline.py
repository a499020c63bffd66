"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` and works on all that its predecessor kept.  Its result is written as
Parquet and read again, so a lost executor never repeats earlier stages.  The filtering
stages return the columns of ``documents``; the last one returns the place of every piece of text.
"""

from __future__ import annotations

import functools
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.decontamination import without_passages
from tallyward.llm.language_id import fit_language_model, identify
from tallyward.llm.minhash_dedup import near_duplicates
from tallyward.llm.packing import pack
from tallyward.llm.toxicity import fit_toxicity, score_toxicity
from tallyward.session import work_root
from tallyward.sources.tables import read_table

BATCH_BYTES = "4m"
"""Rows that go to Python at a time.  Spark's own limits allow 10,000 texts, tens of MB, of which an executor holds several
copies for every core."""

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with :data:`BATCH_BYTES` set for the session, and left set, since the result is computed later."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, folder)
    return run_stage


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that read like no language: those without a letter, and those far odder than labelled ones.

    Where no document has a known language, all letters will do.
    """
    model = fit_language_model(docs, "doc_id", "text", "lang")
    return identify(_with_text(docs), model).where("plausible").select("document.*")


@in_small_batches
def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are toxic with a probability of 0.7 or more."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(_with_text(docs), model).where("predicted = 0").select("document.*")


def _with_text(docs: DataFrame) -> DataFrame:
    """Documents as one column beside their text, so that no column of theirs clashes with an operator's output."""
    return docs.select(F.struct("*").alias("document"), "text")


@in_small_batches
def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns)


@in_small_batches
def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return without_passages(docs, read_table(spark, folder, "benchmark"))


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the remaining documents into sequences of 1024 tokens."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    base = posixpath.join(work_root(spark), "tallyward", f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(posixpath.join(base, name))
        docs = spark.read.parquet(posixpath.join(base, name))
    return docs
