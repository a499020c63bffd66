"""Multi-table audit: data dictionary, missing-value ranking and key links between tables.

Every table is profiled by one aggregate pass (see :mod:`tallyward.operators.profiling`);
the per-table results are a few rows each and are unioned.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.operators.joins import key_linkage
from tallyward.operators.profiling import column_info, column_stats, missing_by_column, table_summary
from tallyward.sources.tables import HOSPITAL_TABLES, discover_tables, read_table

log = logging.getLogger(__name__)

LINKS = [
    ("patients", "admissions", ["subject_id"]),
    ("patients", "diagnoses_icd", ["subject_id"]),
    ("patients", "labevents", ["subject_id"]),
    ("admissions", "diagnoses_icd", ["hadm_id"]),
    ("admissions", "labevents", ["hadm_id"]),
    ("d_labitems", "labevents", ["itemid"]),
    ("d_icd_diagnoses", "diagnoses_icd", ["icd_code", "icd_version"]),
]
"""Declared parent-child key links of the hospital tables: (parent, child, key columns)."""

LINKAGE_SCHEMA = ("parent string, child string, key_columns string, child_rows bigint, "
                  "null_key_rows bigint, matched_rows bigint, orphan_rows bigint, parent_keys bigint")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_column_stats(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([column_stats(df, name) for name, df in tables.items()])


def table_catalog_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table ranked by rows (descending), ties by name."""
    summary = table_summary(all_column_stats(tables))
    order = [F.col("rows").desc(), F.col("table_name").asc()]
    return summary.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          "table_name", "rows", "columns", "missing_cells", "missing_pct",
                          "logical_bytes")


def missing_by_column_frame(tables: dict[str, DataFrame]) -> DataFrame:
    return missing_by_column(all_column_stats(tables))


def top_missing_columns_frame(tables: dict[str, DataFrame], n: int = 20) -> DataFrame:
    order = [F.col("missing_pct").desc(), F.col("table_name").asc(), F.col("column_name").asc()]
    top = missing_by_column_frame(tables).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "table_name", "column_name", "missing", "missing_pct")


def column_info_frame(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([column_info(df, name) for name, df in tables.items()])


def key_linkage_frame(tables: dict[str, DataFrame], links=LINKS) -> DataFrame:
    """Counts for every declared link whose two tables are present; others are logged."""
    parts = []
    for parent, child, keys in links:
        if parent not in tables or child not in tables:
            log.warning("link %s -> %s skipped: table missing", parent, child)
            continue
        counts = key_linkage(tables[parent], tables[child], keys)
        parts.append(counts.select(F.lit(parent).alias("parent"), F.lit(child).alias("child"),
                                   F.lit(",".join(keys)).alias("key_columns"), "child_rows",
                                   "null_key_rows", "matched_rows", "orphan_rows", "parent_keys"))
    if not parts:
        spark = next(iter(tables.values())).sparkSession if tables else None
        if spark is None:
            raise ValueError("no tables to link")
        return spark.createDataFrame([], LINKAGE_SCHEMA)
    return _union(parts)


# ---------------------------------------------------------------------------------------
# Queries over a folder of tables.


def hospital_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Discover the hospital tables in ``folder``; unreadable ones are reported and skipped."""
    tables, failures = discover_tables(spark, folder, names=HOSPITAL_TABLES)
    for name, error in failures.items():
        log.warning("table %s skipped: %s", name, error)
    return {name: tables[name] for name in HOSPITAL_TABLES if name in tables}


def table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return table_catalog_frame(hospital_tables(spark, folder))


def missing_by_column_query(spark: SparkSession, folder: str) -> DataFrame:
    return missing_by_column_frame(hospital_tables(spark, folder))


def top_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    return top_missing_columns_frame(hospital_tables(spark, folder))


def column_info_query(spark: SparkSession, folder: str) -> DataFrame:
    return column_info_frame(hospital_tables(spark, folder))


def key_linkage_query(spark: SparkSession, folder: str) -> DataFrame:
    needed = {t for link in LINKS for t in link[:2]}
    return key_linkage_frame({t: read_table(spark, folder, t) for t in needed})


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered under their own names.

KEY_LINKAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{p}' AS parent, '{c}' AS child, '{",".join(k)}' AS key_columns,
       count(*) AS child_rows,
       count(*) FILTER (WHERE {" OR ".join(f"x.{c_} IS NULL" for c_ in k)}) AS null_key_rows,
       count(*) FILTER (WHERE {" AND ".join(f"x.{c_} IS NOT NULL" for c_ in k)} AND EXISTS
             (SELECT 1 FROM {p} y WHERE {" AND ".join(f"y.{c_} = x.{c_}" for c_ in k)})) AS matched_rows,
       count(*) - count(*) FILTER (WHERE {" OR ".join(f"x.{c_} IS NULL" for c_ in k)})
         - count(*) FILTER (WHERE {" AND ".join(f"x.{c_} IS NOT NULL" for c_ in k)} AND EXISTS
             (SELECT 1 FROM {p} y WHERE {" AND ".join(f"y.{c_} = x.{c_}" for c_ in k)})) AS orphan_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {", ".join(k)} FROM {p}
                              WHERE {" AND ".join(f"{c_} IS NOT NULL" for c_ in k)}) z) AS parent_keys
FROM {c} x"""
    for p, c, k in LINKS)

HOSPITAL_SCHEMAS = {
    "patients": [("subject_id", "bigint"), ("gender", "string"), ("anchor_age", "int"),
                 ("anchor_year", "int"), ("anchor_year_group", "string"), ("dod", "date")],
    "admissions": [("hadm_id", "bigint"), ("subject_id", "bigint"), ("admittime", "timestamp_ntz"),
                   ("dischtime", "timestamp_ntz"), ("deathtime", "timestamp_ntz"),
                   ("admission_type", "string"), ("admission_location", "string"),
                   ("discharge_location", "string"), ("insurance", "string"),
                   ("hospital_expire_flag", "int")],
    "diagnoses_icd": [("subject_id", "bigint"), ("hadm_id", "bigint"), ("seq_num", "int"),
                      ("icd_code", "string"), ("icd_version", "string")],
    "d_icd_diagnoses": [("icd_code", "string"), ("icd_version", "string"), ("long_title", "string")],
    "labevents": [("labevent_id", "bigint"), ("subject_id", "bigint"), ("hadm_id", "bigint"),
                  ("specimen_id", "bigint"), ("itemid", "bigint"), ("order_provider_id", "string"),
                  ("charttime", "timestamp_ntz"), ("storetime", "timestamp_ntz"), ("value", "string"),
                  ("valuenum", "double"), ("valueuom", "string"), ("ref_range_lower", "double"),
                  ("ref_range_upper", "double"), ("flag", "string"), ("priority", "string"),
                  ("comments", "string")],
    "d_labitems": [("itemid", "bigint"), ("label", "string"), ("fluid", "string"), ("category", "string")],
    "csv_lines": [("file", "string"), ("line_no", "bigint"), ("line", "string")],
}
"""Declared columns of the hospital tables, which the reference SQL below spells out."""

_WIDTH_SQL = {"bigint": 8, "int": 4, "date": 4, "double": 8, "timestamp_ntz": 8, "boolean": 1}


def _present_sql(col: str, dtype: str) -> str:
    return f"{col} IS NOT NULL AND NOT isnan({col})" if dtype == "double" else f"{col} IS NOT NULL"


def _column_rows_sql(table: str) -> str:
    parts = []
    for i, (col, dtype) in enumerate(HOSPITAL_SCHEMAS[table]):
        size = f"strlen({col})" if dtype == "string" else str(_WIDTH_SQL[dtype])
        parts.append(
            f"SELECT '{table}' AS table_name, {i + 1} AS position, '{col}' AS column_name, "
            f"'{dtype}' AS data_type, count(*) FILTER (WHERE {_present_sql(col, dtype)}) AS non_null, "
            f"count(*) AS rows, CAST(coalesce(sum({size}) FILTER (WHERE {_present_sql(col, dtype)}), 0) "
            f"AS BIGINT) AS bytes FROM {table}")
    return "\nUNION ALL\n".join(parts)


_COLUMN_ROWS_SQL = "\nUNION ALL\n".join(_column_rows_sql(t) for t in HOSPITAL_TABLES)

COLUMN_INFO_SQL = f"""
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, non_null, rows
FROM ({_COLUMN_ROWS_SQL}) c
"""

TABLE_CATALOG_SQL = f"""
WITH t AS (SELECT table_name, max(rows) AS rows, CAST(count(*) AS INTEGER) AS columns,
                  CAST(sum(rows - non_null) AS BIGINT) AS missing_cells, CAST(sum(bytes) AS BIGINT) AS logical_bytes
           FROM ({_COLUMN_ROWS_SQL}) c GROUP BY table_name)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, table_name ASC) AS INTEGER) AS rank, table_name, rows, columns,
       missing_cells,
       CASE WHEN rows > 0 THEN CAST(missing_cells AS DOUBLE) / CAST(rows * columns AS DOUBLE) * 100 ELSE 0.0 END
         AS missing_pct,
       logical_bytes
FROM t
"""

MISSING_BY_COLUMN_SQL = f"""
SELECT table_name, column_name, rows - non_null AS missing,
       100 * CAST(rows - non_null AS DOUBLE) / CAST(rows AS DOUBLE) AS missing_pct
FROM ({_COLUMN_ROWS_SQL}) c WHERE rows - non_null > 0
"""

TOP_MISSING_COLUMNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY missing_pct DESC, table_name ASC, column_name ASC) AS INTEGER) AS rank,
       table_name, column_name, missing, missing_pct
FROM ({MISSING_BY_COLUMN_SQL}) m ORDER BY rank LIMIT 20
"""
