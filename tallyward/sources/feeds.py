"""Raw text lines of the landing CSV feeds.

Two shapes of input carry the same lines:

* a table of ``(file, line_no, line)`` rows, one per physical line, as a landing zone
  catalog records them; the header is ``line_no = 1`` of every file;
* the landing files themselves, read with :func:`scan_lines`.

Either way the header line of every file is skipped whatever it holds, and every other
line, blank ones included, is a data line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.session import work_root


@dataclass(frozen=True)
class Feed:
    """One landing feed: its name and the path prefix of its files."""
    name: str
    prefix: str


PATIENTS = Feed("patients", "hosp/patients/")
DIAGNOSES = Feed("diagnoses", "hosp/diagnoses_icd/")
LOOKUP = Feed("lookup", "hosp/d_icd_diagnoses")
FEEDS = (PATIENTS, DIAGNOSES, LOOKUP)
"""The three feeds of the hospital extract: patients, coded diagnoses, the code dictionary."""


def data_lines(lines: DataFrame, feed: Feed | None = None) -> DataFrame:
    """Data lines (headers dropped) of one feed, or of all files when ``feed`` is None.

    The prefix test is a ``startswith`` filter, which Parquet scans receive as a pushed
    string filter.  Lines that name their ``source`` are told apart by it instead.
    """
    out = lines.where(F.col("line_no") > 1)
    if feed is not None and "source" in lines.columns:
        out = out.where(F.col("source") == feed.name).drop("source")
    elif feed is not None:
        out = out.where(F.col("file").startswith(feed.prefix))
    return out


def tag_feeds(lines: DataFrame, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Data lines of the given feeds with a ``source`` column naming each line's feed."""
    if "source" in lines.columns:
        return data_lines(lines).where(F.col("source").isin([feed.name for feed in feeds]))
    source = None
    for feed in feeds:
        cond = F.col("file").startswith(feed.prefix)
        source = F.when(cond, F.lit(feed.name)) if source is None else source.when(cond, F.lit(feed.name))
    return data_lines(lines).withColumn("source", source).where(F.col("source").isNotNull())


def scan_lines(spark: SparkSession, paths: dict[Feed, str]) -> DataFrame:
    """``source, file, line_no, line`` of every line of landing files; ``paths`` names each feed's files.

    Headers and blank lines are included, and numbers start at 1 in every file, so the result
    is used like a line table.  Large files are read by many tasks: lines are stored once with their
    order within the part of the file a task read, and each part's first line number is added afterwards.
    """
    found = None
    for feed, path in paths.items():
        # A trailing carriage return belongs to the line break.
        part = spark.read.text(path, lineSep="\n").select(
            F.lit(feed.name).alias("source"), F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", r"\r\z", "").alias("line"))
        found = part if found is None else found.unionByName(part)
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(spark))
    stored = found.checkpoint(eager=True)
    blocks = stored.groupBy("source", "file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source", "file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("source", "file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1
                                                       - F.col("first")).alias("shift"))
    return stored.join(starts, ["source", "file", "block"]).select(
        "source", "file", (F.col("place") + F.col("shift")).alias("line_no"), "line")
