"""Lookups, cohort filters and referential-integrity checks.

Join sides are reduced before they meet: dictionaries to one row per key, fact tables to
one row per key when only counts are needed.  No broadcast is forced on a side whose size
grows with the data; adaptive execution turns a join into a broadcast only after it has
measured the smaller side, and falls back to a sort-merge join (with skew splitting)
otherwise.  Sides bounded by a top-k are broadcast explicitly; one-row results are
combined without any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition matching missing to missing, as table-level membership tests do."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def one_per_key(dim: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Reduce a dictionary to one deterministic value (the largest) per key."""
    return dim.groupBy(*keys).agg(F.max(value).alias(value))


def lookup_default(df: DataFrame, dim: DataFrame, keys: list[str], value: str,
                   default: str, name: str | None = None) -> DataFrame:
    """Attach ``value`` from ``dim`` by ``keys``; a miss gives ``default``; never adds rows.

    Duplicate dictionary keys are reduced to one value per key first, so every row of a
    key gets the same value.
    """
    one = one_per_key(dim.where(F.col(value).isNotNull()), keys, value)
    out = df.join(one.withColumnRenamed(value, "_found"), keys, "left")
    return out.withColumn(name or value, F.coalesce(F.col("_found"), F.lit(default))).drop("_found")


def attach_features(entities: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Left-join per-entity aggregates; entities without facts get NULL, not 0."""
    return entities.join(features, key, "left")


def enrich(facts: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    """Left join to a dictionary; repeated dictionary keys multiply rows."""
    return facts.join(dim, keys, "left")


def cohort_rows(facts: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Facts whose ``key`` is in the cohort; repeated cohort keys do not multiply rows."""
    members = cohort.select(key).distinct()
    return facts.join(members, null_safe_condition(facts, members, [key]), "left_semi")


def orphans(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Child rows whose key matches no parent row (missing matches missing)."""
    parents = parent.select(*keys).distinct()
    return child.join(parents, null_safe_condition(child, parents, keys), "left_anti")


def keep_top(df: DataFrame, top: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is one of the values in ``top``, a table bounded by a top-k."""
    return df.join(F.broadcast(top.select(col)), col, "left_semi")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def key_linkage(parent: DataFrame, child: DataFrame, keys: list[str]) -> DataFrame:
    """Matched, orphan and null-key child rows of one parent-child key link.

    The child is first reduced to one row per key with its row count, and the parent to
    its distinct non-missing keys, so the join moves one row per key, not per fact.  One
    SQL statement, so the plan is analysed once.
    """
    k = ", ".join(_q(c) for c in keys)
    any_null = " OR ".join(f"c.{_q(c)} IS NULL" for c in keys)
    no_null = " AND ".join(f"{_q(c)} IS NOT NULL" for c in keys)
    on = " AND ".join(f"c.{_q(c)} = p.{_q(c)}" for c in keys)
    sql = f"""
    WITH c AS (SELECT {k}, count(1) AS _rows FROM {{child}} GROUP BY {k}),
    p AS (SELECT DISTINCT {k} FROM {{parent}} WHERE {no_null}),
    linked AS (
      SELECT c._rows, ({any_null}) AS _null_key, p.{_q(keys[0])} IS NOT NULL AS _matched
      FROM c LEFT JOIN p ON {on}),
    counts AS (
      SELECT CAST(coalesce(sum(_rows), 0) AS BIGINT) AS child_rows,
             CAST(coalesce(sum(CASE WHEN _null_key THEN _rows END), 0) AS BIGINT) AS null_key_rows,
             CAST(coalesce(sum(CASE WHEN NOT _null_key AND _matched THEN _rows END), 0) AS BIGINT)
               AS matched_rows
      FROM linked)
    SELECT child_rows, null_key_rows, matched_rows,
           child_rows - null_key_rows - matched_rows AS orphan_rows,
           (SELECT count(1) FROM p) AS parent_keys
    FROM counts
    """
    return child.sparkSession.sql(sql, child=child, parent=parent)


def combine_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Gather independent one-row results (global aggregates) into a single row.

    No join: each input is padded with NULL columns for the others' fields, the padded
    rows are unioned (one row per input) and a global aggregate keeps, per column, the
    value of the row that carries it.  Column names must not repeat across inputs.
    """
    frames = [first, *others]
    fields = [(f.name, f.dataType) for df in frames for f in df.schema.fields]
    names = [n for n, _ in fields]
    if len(set(names)) != len(names):
        raise ValueError(f"combined results repeat a column name: {names}")
    padded = []
    for i, df in enumerate(frames):
        own = set(df.columns)
        padded.append(df.select(
            F.lit(i).alias("_part"),
            *[F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t in fields]))
    rows = padded[0]
    for p in padded[1:]:
        rows = rows.unionByName(p)
    return rows.agg(*[F.max_by(F.col(n), F.when(F.col("_part") == i, F.lit(1)))
                      .alias(n) for i, df in enumerate(frames) for n in df.columns])
