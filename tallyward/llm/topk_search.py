"""Exact top-k search by inner product with the threshold algorithm.

Vectors are cut into blocks of bounded size, and so are the queries; every pair of blocks is
one group of a Spark cogroup.  A group sorts its vectors once per dimension.  For each query it reads
all those lists from their best end, scores the vectors it meets, and stops when no
vector further down could reach the query's k-th best score.  The best k of each block are then ranked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.sources.tables import read_table

BLOCK_ROWS = 8_192
"""Vectors in a block (about); queries come in blocks of the same size."""
FIRST_DEPTH = 64
"""List entries read per dimension before the stop rule is first tried; then four times more each time."""
QUANTUM = 256


def usable(vector: str) -> Column:
    """Whether a vector and all its components are present and finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.col(vector).isNotNull() & F.forall(vector, finite)


def threshold_search(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, k: int,
                     orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the k best of ``vectors`` (rows) for one query, best first.

    ``orders[d]`` lists the rows by ascending component d.  Equal scores go to the smaller id;
    the query's own row takes no part.
    """
    count, used = len(vectors), np.flatnonzero(query)
    seen = np.zeros(count, dtype=bool)
    rows, scores = np.empty(0, dtype=np.intp), np.empty(0)
    ascending, depth = query[used] < 0, FIRST_DEPTH
    while True:
        depth = min(depth, count) if len(used) else count
        met = np.zeros(count, dtype=bool)
        if depth == count:
            met[:] = True
        else:
            met[orders[used[ascending], :depth]] = True
            met[orders[used[~ascending], count - depth:]] = True
        new = np.flatnonzero(met & ~seen)
        seen |= met
        new = new[ids[new] != query_id]
        rows, scores = np.append(rows, new), np.append(scores, vectors[new] @ query)
        if len(rows) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[scores >= least], scores[scores >= least]
            best = np.lexsort((ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
        if depth == count:
            break
        edge = np.where(ascending, orders[used, depth - 1], orders[used, count - depth])
        if len(rows) == k and vectors[edge, used] @ query[used] < scores.min():
            break
        depth *= 4
    best = np.lexsort((ids[rows], -scores))
    return rows[best], scores[best]


def top_k(queries: DataFrame, vectors: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k rows of ``vectors`` that score highest per query.

    Components are integers (as doubles or longs), so scores are exact below 2**53.  Only vectors
    of equal length are compared.  A query with fewer than k partners gets all of them, and one
    without any gets no row.  Null vectors take no part; repeated rows count separately.
    """
    size = F.size("v").alias("size")
    rows = vectors.where(F.col(vector).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("v"))
    asked = queries.where(F.col(vector).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("v"))
    blocks, asked_blocks = (max(1, math.ceil(df.count() / BLOCK_ROWS)) for df in (rows, asked))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = rows.select("id", "v", size, part(blocks).alias("block"), every(asked_blocks).alias("asked_block"))
    right = asked.select("id", "v", size, every(blocks).alias("block"), part(asked_blocks).alias("asked_block"))

    def search(own: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if own.num_rows and wanted.num_rows:
            ids, matrix = own["id"].to_numpy(), _matrix(own)
            orders = np.argsort(matrix, axis=0, kind="stable").T.astype(np.int32)
            for query_id, query in zip(wanted["id"].to_pylist(), _matrix(wanted), strict=True):
                best, scores = threshold_search(matrix, ids, query, query_id, k, orders)
                found += zip([query_id] * len(best), ids[best].tolist(), scores.astype(np.int64).tolist(), strict=True)
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    groups = ["size", "block", "asked_block"]
    found = left.groupBy(*groups).cogroup(right.groupBy(*groups)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> np.ndarray:
    lists = table["v"].combine_chunks()
    return np.asarray(lists.flatten(), dtype=np.float64).reshape(len(lists), -1)


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k best partners of every 50th embedding among all others, on quantised components."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding").where(usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * QUANTUM).cast("double"))
        .alias("embedding"))
    return top_k(rows.where(F.col("vec_id") % every == 0), rows, k)


NEAREST_EMBEDDINGS_SQL = """
WITH rows AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT q.vec_id AS query_id, r.vec_id,
         CAST(list_sum(list_transform(list_zip(q.v, r.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM rows q JOIN rows r ON q.vec_id % 50 = 0 AND q.vec_id <> r.vec_id AND len(q.v) = len(r.v))
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
