"""Vector compression: one byte-sized code per part of a vector, found by equal-average search.

Vectors are quantised to integers and cut into equal parts, and every part position has a codebook of its own.  Codebooks
start from the first vectors and are refined by rounds of assigning all parts and averaging; Spark adds
up exact integer sums, so the result does not depend on how the rows are divided.

A codebook's entries are sorted by the sum of their components.  A part begins at the entry whose sum is next to its own and
moves outwards.  By the Cauchy-Schwarz inequality a gap between two sums, squared and divided by the number of
components, is at most the distance, so a side ends once this bound is above the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.frames import durable, other_columns
from tallyward.llm.topk_search import usable
from tallyward.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
LARGEST = 1 << 20
"""Quantised components beyond this count as this.  Distances then stay exact in 64 bits for parts of up to 1000."""
OUTPUT = ["code", "error"]


class Codebooks(NamedTuple):
    """``entries[part, index]`` is a codebook entry; ``scale`` of its steps make one unit of the vectors."""

    entries: np.ndarray
    scale: int = SCALE

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def quantised_parts(vectors: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Vectors of equal length as integers, rounded down: ``[part, row, position]``."""
    values = np.floor(np.asarray(vectors.flatten(), dtype=np.float64) * scale).clip(-LARGEST, LARGEST)
    width = len(values) // (max(1, len(vectors)) * parts)
    return values.astype(np.int64).reshape(len(vectors), parts, width).transpose(1, 0, 2)


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the index of the nearest entry of ``book`` and its squared distance.

    Equal distances go to the lower index.
    """
    size = book.shape[1]
    order = np.argsort(book.sum(axis=1), kind="stable")
    sums, own = book.sum(axis=1)[order], rows.sum(axis=1)
    best = np.full(len(rows), 4 * LARGEST ** 2 * size)
    index = np.full(len(rows), len(book))
    every, start = np.arange(len(rows)), np.searchsorted(sums, own)
    sides = [(every, start, 1), (every, start - 1, -1)]
    while sides:
        going_on = []
        for at, place, step in sides:
            inside = (place >= 0) & (place < len(book))
            at, place = at[inside], place[inside]
            open_rows = (sums[place] - own[at]) ** 2 <= best[at] * size
            at, place = at[open_rows], place[open_rows]
            if len(at):
                entry = order[place]
                distance = ((rows[at] - book[entry]) ** 2).sum(axis=1)
                closer = (distance < best[at]) | ((distance == best[at]) & (entry < index[at]))
                best[at[closer]], index[at[closer]] = distance[closer], entry[closer]
                going_on.append((at, place + step, step))
        sides = going_on
    return index, best


def _comparable(vector: str, length: int) -> Column:
    """The vector, or null if it has another length or holds null or non-finite components."""
    return F.when(usable(vector) & (F.size(vector) == length), F.col(vector))


def fit_codebooks(df: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks:
    """Learn one codebook of up to ``entries`` (256 at most) for each of ``parts`` equal parts, from all vectors.

    The vectors with the smallest ids are the first entries.  In each round every entry becomes the mean, rounded
    down, of the parts nearest to it; entries without any stay.  The first vector sets the length, a multiple of
    ``parts``; vectors of other lengths, null ones and those with null or non-finite components take no part.
    Every task adds up its own sums, so the driver receives as many numbers as the codebooks have, whatever the input.
    """
    order = [F.asc_nulls_last(key), vector]
    usable_rows = df.where(usable(vector))
    first = usable_rows.orderBy(*order).select(F.size(vector)).first()
    length = first[0] if first else parts
    if length % parts or not length or entries > 256:
        raise ValueError(f"vectors of {length} components do not divide into {parts} parts, or over 256 entries")
    rows = df.select(F.col(key), _comparable(vector, length).alias("v")).where("v IS NOT NULL")
    start = rows.orderBy(F.asc_nulls_last(key), "v").limit(entries).select("v").toArrow()["v"].combine_chunks()
    books = quantised_parts(start, scale, parts).copy()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)  # the last number is a count
        for batch in batches:
            for part, values in enumerate(quantised_parts(batch.column(0), scale, parts)):
                np.add.at(totals[part], nearest(values, books[part])[0],
                          np.append(values, np.ones((len(values), 1), dtype=np.int64), axis=1))
        yield pa.RecordBatch.from_pydict({"place": np.arange(totals.size), "total": totals.ravel()})

    for _ in range(rounds if len(start) else 0):
        sums = rows.select("v").mapInArrow(add_up, "place long, total long") \
            .groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        totals.ravel()[sums["place"].to_numpy()] = sums["total"].to_numpy()
        used = totals[:, :, -1] > 0
        books[used] = totals[used][:, :-1] // totals[used][:, -1:]
    return Codebooks(books, scale)


def encode(df: DataFrame, codebooks: Codebooks, vector: str) -> DataFrame:
    """``df`` with ``code``, one byte per part, and ``error``, the squared distance in quantised steps.

    Both are null for a vector that is null, has another length or holds null or non-finite components, and if the
    codebooks are empty.  Columns of ``df`` named like an output are replaced.
    """
    kept, (books, scale) = other_columns(df, OUTPUT), codebooks
    parts, count, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(len(kept))
            present = np.flatnonzero(given.is_valid().to_numpy(zero_copy_only=False))
            codes, errors = np.full(len(given), None), np.full(len(given), None)
            if count and len(present):
                found = [nearest(v, book) for v, book in
                         zip(quantised_parts(given.drop_null(), scale, parts), books, strict=True)]
                codes[present] = [row.tobytes() for row in np.stack([i for i, _ in found], axis=1).astype(np.uint8)]
                errors[present] = sum(e for _, e in found)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes, pa.binary()),
                                              pa.array(errors, pa.int64())], names=[*kept, *OUTPUT])

    schema = df.select(*kept, F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")).schema
    return df.select(*kept, _comparable(vector, parts * width).alias("_coded_vector")).mapInArrow(assign, schema)


def decode(codes: list[bytes], codebooks: Codebooks) -> np.ndarray:
    """The vectors that codes stand for, one per row."""
    index = np.frombuffer(b"".join(codes), dtype=np.uint8).reshape(len(codes), -1)
    books = codebooks.entries
    return books[np.arange(len(books)), index].reshape(len(codes), -1) / codebooks.scale


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all usable embeddings, with the error of each and of all that share its label."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding").where(usable("embedding"))
    codebooks = fit_codebooks(rows, "vec_id", "embedding")
    coded = durable(encode(rows, codebooks, "embedding").select("vec_id", "label", *OUTPUT))
    errors = coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"))
