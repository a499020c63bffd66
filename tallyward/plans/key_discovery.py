"""Links between tables, found from the values of their columns alone.

Every distinct value is listed once with the columns that hold it.  Columns that share values then show up together in these
short lists, so one pass compares all pairs of columns; no two columns are ever joined.  The lists are
counted by content first: few combinations of columns exist, however many values there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.text import percentage
from tallyward.sources.tables import read_table

KEY_TYPES = ("bigint", "string")
LINKED_TABLES = ["patients", "admissions", "diagnoses_icd", "d_icd_diagnoses", "labevents", "d_labitems"]


def key_discovery_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per ordered pair of columns of different tables that share a value.

    Candidates are all BIGINT and STRING columns, and only equal types are compared, exactly as stored; NULL
    matches nothing.  ``coverage_pct`` is the share of the child's distinct values that the parent has, and
    ``parent_unique`` tells whether no value occurs twice in the parent column.
    """
    columns = [(table, c, dtype) for table, df in tables.items() for c, dtype in df.dtypes if dtype in KEY_TYPES]
    number = {(table, c): i for i, (table, c, _) in enumerate(columns)}

    def values(table: str, df: DataFrame) -> DataFrame:
        """``col, num, txt, n`` for the distinct values of all candidates of one table, which is read once."""
        own = [(c, dtype) for c, dtype in df.dtypes if dtype in KEY_TYPES]
        cells = F.array(*(F.struct(
            F.lit(number[table, c]).alias("col"), (F.col(f"`{c}`") if dtype == "bigint" else F.lit(None).cast("bigint")).alias("num"),
            (F.col(f"`{c}`") if dtype == "string" else F.lit(None).cast("string")).alias("txt")) for c, dtype in own))
        return df.select(F.inline(cells)).where("num IS NOT NULL OR txt IS NOT NULL") \
            .groupBy("num", "txt", "col").agg(F.count(F.lit(1)).alias("n"))

    lists = reduce(DataFrame.unionByName, [values(t, df) for t, df in tables.items() if any(k[0] == t for k in number)]) \
        .groupBy("num", "txt").agg(F.sort_array(F.collect_list(F.struct("col", (F.col("n") > 1).alias("repeats")))).alias("held"))
    combinations = lists.groupBy("held").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    each = combinations.select("n", "held", F.explode("held").alias("own"))
    totals = each.groupBy(F.col("own.col").alias("col")).agg(
        F.sum("n").alias("values"), (~F.max("own.repeats")).alias("is_unique"))
    names = tables_of(combinations.sparkSession, columns)
    known = totals.join(names, "col").checkpoint(eager=True)
    shared = each.select("n", F.col("own.col").alias("child"), F.explode("held.col").alias("parent")) \
        .groupBy("child", "parent").agg(F.sum("n").alias("shared_values"))
    child = known.select(F.col("col").alias("child"), F.col("table_name").alias("child_table"),
                         F.col("column_name").alias("child_column"), F.col("values").alias("child_values"))
    parent = known.select(F.col("col").alias("parent"), F.col("table_name").alias("parent_table"),
                          F.col("column_name").alias("parent_column"), F.col("is_unique").alias("parent_unique"))
    return shared.join(child, "child").join(parent, "parent").where("child_table <> parent_table").select(
        "child_table", "child_column", "parent_table", "parent_column", "child_values", "shared_values",
        percentage(F.col("shared_values"), F.col("child_values")).alias("coverage_pct"), "parent_unique")


def tables_of(spark: SparkSession, columns: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame([(i, table, c) for i, (table, c, _) in enumerate(columns)],
                                 "col int, table_name string, column_name string")


def key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return key_discovery_frame({name: read_table(spark, folder, name) for name in LINKED_TABLES})


def _reference_sql() -> str:
    """DuckDB statement that compares every pair of columns by a join of their distinct values."""
    columns = {
        "bigint": [("patients", "subject_id"), ("admissions", "hadm_id"), ("admissions", "subject_id"),
                   ("diagnoses_icd", "subject_id"), ("diagnoses_icd", "hadm_id"), ("labevents", "labevent_id"),
                   ("labevents", "subject_id"), ("labevents", "hadm_id"), ("labevents", "specimen_id"),
                   ("labevents", "itemid"), ("d_labitems", "itemid")],
        "text": [("patients", "gender"), ("patients", "anchor_year_group"), ("admissions", "admission_type"),
                 ("admissions", "admission_location"), ("admissions", "discharge_location"), ("admissions", "insurance"),
                 ("diagnoses_icd", "icd_code"), ("diagnoses_icd", "icd_version"), ("d_icd_diagnoses", "icd_code"),
                 ("d_icd_diagnoses", "icd_version"), ("d_icd_diagnoses", "long_title"),
                 ("labevents", "order_provider_id"), ("labevents", "value"), ("labevents", "valueuom"),
                 ("labevents", "flag"), ("labevents", "priority"), ("labevents", "comments"), ("d_labitems", "label"),
                 ("d_labitems", "fluid"), ("d_labitems", "category")]}
    parts = " UNION ALL ".join(
        f"SELECT '{t}' AS t, '{c}' AS c, '{kind}' || CAST({c} AS VARCHAR) AS v, count(*) AS n FROM {t} "
        f"WHERE {c} IS NOT NULL GROUP BY ALL" for kind, own in columns.items() for t, c in own)
    return f"""
    WITH v AS ({parts}),
    s AS (SELECT t, c, count(*) AS n_values, max(n) = 1 AS is_unique FROM v GROUP BY t, c)
    SELECT a.t AS child_table, a.c AS child_column, b.t AS parent_table, b.c AS parent_column,
           any_value(sa.n_values) AS child_values, count(*) AS shared_values,
           count(*) / any_value(sa.n_values) * 100 AS coverage_pct, any_value(sb.is_unique) AS parent_unique
    FROM v a JOIN v b ON a.v = b.v AND a.t <> b.t
    JOIN s sa ON sa.t = a.t AND sa.c = a.c JOIN s sb ON sb.t = b.t AND sb.c = b.c
    GROUP BY 1, 2, 3, 4
    """


KEY_DISCOVERY_SQL = _reference_sql()
