"""Records and line numbers of CSV files of any size, read in parts by many tasks.

A quoted field may hold line breaks, so a line is not a record, and a task that starts in the middle of a file cannot tell
whether it stands inside quotes.  The number of quotes before it can: an odd number means inside.  A first pass
counts lines and quotes per part of a file; sums over the earlier parts then say how many lines and
records came before a part and how it begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.csv_fields import split_csv

PART = ["path", "block"]
BLANK = ["", "\r"]


def file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``path, block, value``: the lines of text files as they are, without their line feed.

    ``path`` is decoded, and ``block`` is where in the file the part begins that a task reads.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return spark.read.option("recursiveFileLookup", "true").text(paths, lineSep="\n").select(
        path.alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")


def _counted(lines: DataFrame, totals: bool) -> DataFrame:
    """Running counts within each part of a file: one row per line, or with ``totals`` one per part.

    ``odd`` is 1 where an odd number of quotes stands before the line (or in the part), ``n`` counts the lines, and
    ``even_starts`` and ``odd_starts`` the lines that would begin a record if the part began outside or inside quotes.
    """
    columns = lines.columns
    extra = ["odd", "n", "even_starts", "odd_starts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, state = None, np.zeros(4, dtype=np.int64)
        for batch in batches:
            key, block, odd, blank = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(-4, 0))
            counts = np.empty((len(odd), 4), dtype=np.int64)
            edges = np.flatnonzero((key[1:] != key[:-1]) | (block[1:] != block[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, len(odd)], strict=True):
                if start == end:
                    continue
                if part != (key[start], block[start]):
                    if totals and part is not None:
                        yield total(first, state)
                    part, state, first = (key[start], block[start]), np.zeros(4, dtype=np.int64), batch.slice(start, 1)
                before = (np.cumsum(odd[start:end]) - odd[start:end] + state[0]) % 2
                own = counts[start:end]
                own[:, 0], own[:, 1] = before, np.arange(1, end - start + 1) + state[1]
                for side in (0, 1):
                    own[:, 2 + side] = np.cumsum((before == side) & ~blank[start:end]) + state[2 + side]
                state = own[-1].copy()
                state[0] = (before[-1] + odd[end - 1]) % 2
            if not totals:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *map(pa.array, counts.T)], names=[*columns, *extra])
        if totals and part is not None:
            yield total(first, state)

    def total(first: pa.RecordBatch, state: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*first.columns[:2], *(pa.array([n]) for n in state)], names=[*PART, *extra])

    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))
    given = lines.select(*(PART if totals else columns), F.xxhash64("path").alias("_key"), F.col("block").alias("_block"),
                         (quotes % 2).cast("long").alias("_odd"), value.isin(BLANK).alias("_blank"))
    kept = ", ".join(f"{c} {t}" for c, t in (lines.select(PART) if totals else lines).dtypes)
    return given.mapInArrow(count, f"{kept}, " + ", ".join(f"{c} bigint" for c in extra))


def _earlier(lines: DataFrame) -> DataFrame:
    """``path, block, inside, lines_before, records_before`` for every part, and ``is_closed`` for its file."""
    parts = _counted(lines, totals=True).checkpoint(eager=True)
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    known = parts.select("*", (so_far("odd") % 2).alias("inside"), so_far("n").alias("lines_before"),
                         (F.sum("odd").over(Window.partitionBy("path")) % 2 == 0).alias("is_closed"))
    starts = F.when(F.col("inside") == 0, F.col("even_starts")).otherwise(F.col("odd_starts"))
    return known.withColumn("starts", starts).select(*PART, "inside", "lines_before", so_far("starts").alias("records_before"),
                                                     "is_closed")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line`` for the rows of :func:`file_lines`; numbers start at 1 in every file."""
    return _counted(lines, totals=False).join(_earlier(lines), PART).select(
        "path", (F.col("n") + F.col("lines_before")).alias("line_no"), F.col("value").alias("line"))


def csv_records(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """``path, record, fields`` for the rows of :func:`file_lines`, and the files that end inside quotes.

    Commas, doubled quotes and line breaks inside quotes belong to their field.  Records are numbered from 1, the
    header, and end in a line feed, also after a carriage return.  Empty lines between records are none.  Quotes must
    come in pairs, as every writer of CSV makes them: a file that ends inside quotes has no certain records and
    gives none.
    """
    earlier = _earlier(lines).checkpoint(eager=True)
    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))
    spanning = not lines.where(quotes % 2 == 1).isEmpty()
    torn_files = [r.path for r in earlier.where("NOT is_closed").select("path").distinct().collect()]
    before = (F.col("odd") + F.col("inside")) % 2
    # One row per part of a file, so the lines stay where they are.
    placed = _counted(lines, totals=False).join(F.broadcast(earlier.where("is_closed")), PART).select(
        "path", "block", "n", "value", (before == 0).alias("starts"), ((before + quotes) % 2 == 0).alias("ends"),
        (F.col("records_before") + F.when(F.col("inside") == 0, F.col("even_starts")).otherwise(F.col("odd_starts")))
        .alias("record")).where(~(F.col("starts") & value.isin(BLANK)))
    # Only records that span lines are put together; all others stay where they were read.
    whole = placed.where("starts AND ends").select("path", "record", "value")
    text = F.regexp_replace("value", r"\r\z", "")
    if not spanning:
        return whole.select("path", "record", split_csv(text).alias("fields")), torn_files
    pieces = F.array_sort(F.collect_list(F.struct("block", "n", "value")))
    joined = placed.where("NOT (starts AND ends)").groupBy("path", "record").agg(
        F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n").alias("value"))
    return whole.unionByName(joined).select("path", "record", split_csv(text).alias("fields")), torn_files
