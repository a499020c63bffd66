"""Exact quantiles that stay distributed even when one group holds most of the rows.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory, which
fails on a hot group of continuous values.  This operator computes exact order statistics
with ordinary shuffles instead:

1. count rows per (group, value) - a map-side combined aggregate;
2. cut every group's distinct values into ``splits`` value ranges using approximate
   quantile sketches (bounded memory per group), and store the cut points: a sketch depends
   on the order in which its parts arrive, so one computed again may cut elsewhere;
3. total each (group, range) and turn the totals into rank offsets with a window over
   at most ``splits`` rows per group;
4. a window per (group, range) ordered by value gives each distinct value its rank span,
   so a hot group is spread over ``splits`` tasks;
5. every distinct value emits only the target ranks it covers, and one aggregate per
   group gathers at most two values per requested probability.

Quantile ``q(p)`` interpolates linearly at 0-based position ``p * (n - 1)`` of the sorted
values: ``lo + (hi - lo) * frac``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_V, _C = "_qv", "_qc"


def value_counts(df: DataFrame, keys: list[str], value: str | Column) -> DataFrame:
    """``keys, _qv, _qc``: rows per distinct non-missing value (NaN counts as missing)."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    base = df.select(*keys, v.alias(_V)).where(F.col(_V).isNotNull() & ~F.isnan(_V))
    return base.groupBy(*keys, _V).agg(F.count(F.lit(1)).alias(_C))


def stored_value_counts(df: DataFrame, keys: list[str], value: str | Column) -> DataFrame:
    """:func:`value_counts`, checkpointed to the session's checkpoint folder.

    Operators that read the counts more than once (quantiles, then fences and outliers)
    start from this stored table, so the input rows - often a join over the largest
    fact table - are read once; the checkpoint also cuts the lineage, so a lost executor
    does not send the job back to the raw input.
    """
    return value_counts(df, keys, value).checkpoint(eager=True)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quantiles_from_counts(vc: DataFrame, keys: list[str], probs: list[float],
                          splits: int = 32) -> DataFrame:
    """``keys, n, quantiles``: exact interpolated quantiles, one array element per prob.

    ``vc`` holds ``keys, _qv, _qc`` (value counts, see :func:`value_counts`).  The steps after
    the cut points are one SQL statement, so the plan is built and analysed once.
    """
    if not keys:
        raise ValueError("exact quantiles need at least one grouping column")
    k = ", ".join(_q(c) for c in keys)

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{_q(c)} <=> {b}.{_q(c)}" for c in keys)

    probs_sql = "array(" + ", ".join(repr(float(p)) for p in probs) + ")"
    cuts_sql = "array(" + ", ".join(repr(i / splits) for i in range(1, splits)) + ")"
    pos = "(p * CAST(g._qn - 1 AS DOUBLE))"
    # Per group: its size and the value cut points that spread it over tasks.
    groups = vc.groupBy(*map(_q, keys)).agg(
        F.sum(_C).alias("_qn"), F.expr(f"percentile_approx({_V}, {cuts_sql}, 1000)").alias("_qcuts")).checkpoint(eager=True)
    sql = f"""
    WITH b AS (
      SELECT v.*, g._qn, size(filter(g._qcuts, c -> c < v._qv)) AS _qb,
             array_distinct(flatten(transform({probs_sql}, p -> array(floor({pos}), ceil({pos}))))) AS _qt
      FROM {{vc}} v JOIN {{groups}} g ON {on('v', 'g')}),
    t AS (SELECT {k}, _qb, sum(_qc) AS _qbc FROM b GROUP BY {k}, _qb),
    o AS (SELECT {k}, _qb, sum(_qbc) OVER (PARTITION BY {k} ORDER BY _qb) - _qbc AS _qoff FROM t),
    r AS (
      -- running count within (group, value range): each distinct value's rank span
      SELECT b.*, o._qoff + sum(b._qc) OVER (
               PARTITION BY {", ".join(f"b.{_q(c)}" for c in keys)}, b._qb ORDER BY b._qv
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _qend
      FROM b JOIN o ON {on('b', 'o')} AND b._qb = o._qb),
    h AS (
      SELECT {k}, _qn, map_from_entries(collect_list(struct(_qr, _qv))) AS _qm
      FROM (SELECT r.*, explode(filter(_qt, x -> x >= _qend - _qc AND x < _qend)) AS _qr FROM r) hit
      GROUP BY {k}, _qn)
    SELECT {k}, _qn AS n,
           transform({probs_sql}, p -> element_at(_qm, floor(p * CAST(_qn - 1 AS DOUBLE)))
             + (element_at(_qm, ceil(p * CAST(_qn - 1 AS DOUBLE)))
                - element_at(_qm, floor(p * CAST(_qn - 1 AS DOUBLE))))
             * (p * CAST(_qn - 1 AS DOUBLE) - floor(p * CAST(_qn - 1 AS DOUBLE)))) AS quantiles
    FROM h
    """
    return vc.sparkSession.sql(sql, vc=vc, groups=groups)


def exact_quantiles(df: DataFrame, keys: list[str], value: str | Column, probs: list[float],
                    splits: int = 32) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``; groups without values are absent."""
    return quantiles_from_counts(value_counts(df, keys, value), keys, probs, splits)
