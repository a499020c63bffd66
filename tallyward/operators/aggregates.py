"""Counting and summary aggregates.

All of them are single ``groupBy``/``agg`` passes, so Spark combines partial results on
the map side before shuffling; hot keys therefore cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import rounded_ratio
from tallyward.operators.quantiles import quantiles_from_counts

FILTER_WORDS = 1 << 20
"""64-bit words of the filter that tells which rows may repeat; it bounds what is broadcast."""
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
"""Three-letter English month labels, January first."""


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count(cols: list[Column]) -> Column:
    """Distinct combinations of ``cols``; rows with a NULL among them still count."""
    return F.count_distinct(F.struct(*cols))


def rounded_mean(c: Column) -> Column:
    """Mean rounded to one decimal like Python's ``round``; 0.0 on empty input."""
    return rounded_ratio(F.sum(c), F.count(c))


def duplicate_count(df: DataFrame, fingerprint: Column | None = None) -> DataFrame:
    """``rows, distinct_rows, duplicates`` comparing whole rows, NULL equal to NULL.

    Rows are counted by a 64-bit ``fingerprint`` of all columns first, so most of them never move as a whole.  Only where one
    repeats are the rows themselves compared, which keeps the result exact if different rows share a fingerprint.  A
    broadcast bitmap of fixed size holds a bit for every repeated fingerprint and keeps nearly all other rows where they are.
    """
    marked = df.withColumn("_print", F.xxhash64(*(df[f"`{c}`"] for c in df.columns)) if fingerprint is None else fingerprint)
    prints = marked.groupBy("_print").agg(F.count(F.lit(1)).alias("_copies"))
    repeated = prints.where("_copies > 1").select("_print")
    word = F.shiftright("_print", 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).alias("_word")
    bit = F.expr("shiftleft(1L, CAST(_print & 63 AS INT))")
    bitmap = repeated.groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    maybe = marked.withColumn("_word", word).join(F.broadcast(bitmap), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
    again = maybe.join(repeated, "_print", "left_semi").select(*(f"`{c}`" for c in df.columns))
    different = again.groupBy(*(again[f"`{c}`"] for c in df.columns)).agg(F.lit(1).alias("_one"))
    rows = prints.select(F.col("_copies").alias("rows"), (F.col("_copies") == 1).cast("long").alias("distinct_rows")) \
        .unionByName(different.select(F.lit(0).cast("long").alias("rows"), F.lit(1).cast("long").alias("distinct_rows")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return rows.agg(total("rows").alias("rows"), total("distinct_rows").alias("distinct_rows")) \
        .withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))


def month_counts(df: DataFrame, date_col: str, name: str = "n") -> DataFrame:
    """Rows per calendar month over all years: always 12 rows, zero-filled."""
    spark = df.sparkSession
    counts = (df.where(F.col(date_col).isNotNull())
              .groupBy(F.month(date_col).alias("month")).agg(F.count(F.lit(1)).alias(name)))
    months = spark.createDataFrame([(i + 1, m) for i, m in enumerate(MONTH_NAMES)],
                                   "month int, month_name string")
    return (months.join(counts, "month", "left")
            .select("month", "month_name", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)))


STAT_COLUMNS = ["n", "mean", "std", "min", "q25", "q50", "q75", "max"]


def moments_and_counts(df: DataFrame, keys: list[str], value: str) -> tuple[DataFrame, DataFrame]:
    """``(moments, counts)`` of ``value`` per group from one pass over ``df``.

    One aggregate with two grouping sets gives, per group, ``n, mean, std, min, max`` over
    the raw values (NaN counts as missing) and, per (group, value), the value counts
    ``_qv, _qc`` that exact quantiles and outlier counts use.  The combined result is
    small and is checkpointed, so both outputs read it instead of the input.
    """
    v = F.col(value).cast("double")
    clean = df.select(*keys, F.when(~F.isnan(v), v).alias("_dv"))
    k = ", ".join("`" + c.replace("`", "``") + "`" for c in keys)
    lead = f"{k}, " if keys else ""
    sets = f"({k}, _dv), ({k})" if keys else "(_dv), ()"
    both = df.sparkSession.sql(f"""
        SELECT {lead}_dv AS _qv, grouping_id() AS _gid, count(1) AS _qc, count(_dv) AS n,
               avg(_dv) AS mean, stddev_samp(_dv) AS std, min(_dv) AS min, max(_dv) AS max
        FROM {{clean}} GROUP BY GROUPING SETS ({sets})""", clean=clean).checkpoint(eager=True)
    moments = both.where(F.col("_gid") == 1).select(*keys, "n", "mean", "std", "min", "max")
    counts = both.where((F.col("_gid") == 0) & F.col("_qv").isNotNull()).select(*keys, "_qv", "_qc")
    return moments, counts


def describe_long(df: DataFrame, keys: list[str], measure_col: str = "measure",
                  value_col: str = "value") -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of ``value_col`` per group.

    ``df`` is long format: grouping ``keys`` (which include the measure name) and one
    value column.  Groups whose values are all missing keep a row with ``n = 0``.  The
    input is read once (see :func:`moments_and_counts`).
    """
    basic, counts = moments_and_counts(df, keys, value_col)
    qs = quantiles_from_counts(counts, keys, [0.25, 0.5, 0.75]).select(
        *keys,
        F.col("quantiles")[0].alias("q25"),
        F.col("quantiles")[1].alias("q50"),
        F.col("quantiles")[2].alias("q75"),
    )
    cond = None
    for c in keys:
        e = basic[c].eqNullSafe(qs[c])
        cond = e if cond is None else cond & e
    return basic.join(qs, cond, "left").select(*[basic[c] for c in keys], *STAT_COLUMNS)


def to_long(df: DataFrame, keys: list[str], measures: list[str],
            measure_col: str = "measure", value_col: str = "value") -> DataFrame:
    """Unpivot ``measures`` into ``(measure, value)`` rows as doubles."""
    cast = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(keys, measures, measure_col, value_col)


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """``df[cols].describe()``: one row per column with :data:`STAT_COLUMNS`.

    Without any rows every column still has its row, with ``n = 0``.
    """
    found = describe_long(to_long(df, [], cols), ["measure"])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "measure string")
    return names.join(found, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).alias("n"), *STAT_COLUMNS[1:])


def describe_by(df: DataFrame, by: str, col: str) -> DataFrame:
    """The same statistics of one column per value of ``by``."""
    return describe_long(df.select(by, F.col(col).alias("value")), [by]).select(by, *STAT_COLUMNS)
