"""Column-level profiles of whole tables: one aggregate pass per table, never one per column.

Each profile builds a single ``agg`` holding, for every column, its non-missing count and
logical size, then reshapes the one result row into one row per column with ``inline``.
A floating NaN counts as missing, like a NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyward.functions.text import percentage

FIXED_WIDTH_BYTES = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
    T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8,
    T.TimestampNTZType: 8, T.DecimalType: 16,
}
"""Bytes per non-missing value of fixed-width types; strings use their UTF-8 length."""


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _present_sql(df: DataFrame, name: str) -> str:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"({_q(name)} IS NOT NULL AND NOT isnan({_q(name)}))"
    return f"({_q(name)} IS NOT NULL)"


def present(df: DataFrame, name: str) -> Column:
    """True where the column holds a value: not NULL, and not NaN for floating types."""
    return F.expr(_present_sql(df, name))


def _size_sql(df: DataFrame, name: str) -> str:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return f"octet_length({_q(name)})"
    if isinstance(dtype, T.BinaryType):
        return f"length({_q(name)})"
    return str(next((w for t, w in FIXED_WIDTH_BYTES.items() if isinstance(dtype, t)), 8))


def type_name(dtype: T.DataType) -> str:
    """Lower-case SQL type name, as the table declares it."""
    return dtype.simpleString().lower()


def column_stats(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, position, column_name, data_type, non_null, bytes, rows.

    The whole profile is one global aggregate written as SQL expressions (a single plan
    node with two aggregates per column), reshaped into rows with ``inline``.
    """
    aggs = ["count(1) AS _rows"]
    for i, name in enumerate(df.columns):
        ok = _present_sql(df, name)
        aggs.append(f"count_if({ok}) AS _nn{i}")
        aggs.append(f"CAST(coalesce(sum(CASE WHEN {ok} THEN {_size_sql(df, name)} END), 0) AS BIGINT) AS _b{i}")
    one = df.selectExpr(*aggs)
    entries = ", ".join(
        f"named_struct('position', {i + 1}, 'column_name', '{name.replace(chr(39), chr(92) + chr(39))}', "
        f"'data_type', '{type_name(df.schema[name].dataType)}', 'non_null', CAST(_nn{i} AS BIGINT), "
        f"'bytes', _b{i})"
        for i, name in enumerate(df.columns))
    label = table_name.replace("'", "\\'")
    return one.selectExpr(f"'{label}' AS table_name", "_rows AS rows", f"inline(array({entries}))")


def column_info(df: DataFrame, table_name: str) -> DataFrame:
    """``df.info()`` as rows: position, name, type and non-null count per column."""
    return column_stats(df, table_name).select(
        "table_name", "position", "column_name", "data_type", "non_null", "rows")


def table_summary(stats: DataFrame) -> DataFrame:
    """Per table: rows, columns, missing cells, missing % of all cells, logical bytes.

    ``stats`` is the union of :func:`column_stats` of every table.
    """
    per_table = stats.groupBy("table_name").agg(
        F.first("rows").alias("rows"),
        F.count(F.lit(1)).cast("int").alias("columns"),
        F.sum(F.col("rows") - F.col("non_null")).cast("long").alias("missing_cells"),
        F.sum("bytes").cast("long").alias("logical_bytes"),
    )
    return per_table.withColumn("missing_pct", percentage(F.col("missing_cells"), F.col("rows") * F.col("columns")))


def missing_by_column(stats: DataFrame) -> DataFrame:
    """Missing count and % of rows per (table, column), only where something is missing."""
    missing = F.col("rows") - F.col("non_null")
    return (stats.where(missing > 0)
            .select("table_name", "column_name", missing.cast("long").alias("missing"),
                    (F.lit(100.0) * missing.cast("double") / F.col("rows").cast("double"))
                    .alias("missing_pct")))


def null_patterns(df: DataFrame) -> DataFrame:
    """Rows per combination of missing flags, one boolean ``<col>_null`` per column."""
    flags = [F.col(c).isNull().alias(f"{c}_null") for c in df.columns]
    return df.select(*flags).groupBy(*[f"{c}_null" for c in df.columns]).agg(
        F.count(F.lit(1)).alias("rows"))
