"""Audit of a folder of CSV tables that come without a schema.

A table is a top-level entry ``<name>.csv``: one file, or a folder of part files that each repeat the header.  Every field of
every record counts towards its column: whether it is missing, and whether it could be an integer or a number.
These facts combine in any order, so all tables are profiled in one distributed aggregate, whatever their size,
and types hold for all rows instead of a sample.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.text import percentage
from tallyward.sources.csv_records import csv_records, file_lines
from tallyward.sources.tables import table_entries

log = logging.getLogger(__name__)

MISSING_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "None", "null", "nan"]
"""Fields that stand for a missing value; white space alone is a value."""
INTEGER = r"^-?(?:0|[1-9][0-9]*)\z"
NUMBER = r"^[+-]?(?:(?:0|[1-9][0-9]*)(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
"""A zero before another digit marks a code such as 054, which stays text."""
TOP_MISSING = 20


class FolderAudit(NamedTuple):
    """``columns`` has a row per table and column; ``failures`` says why a table is not among them."""

    columns: DataFrame
    failures: dict[str, str]

    def tables(self) -> DataFrame:
        """Tables by row count, largest first."""
        return self.columns.groupBy("table_name").agg(
            F.max("rows").alias("rows"), F.count(F.lit(1)).alias("columns"), F.sum("missing").alias("missing")) \
            .orderBy(F.desc("rows"), "table_name")

    def top_missing(self) -> DataFrame:
        """The columns with the highest share of missing fields."""
        return self.columns.where("missing > 0").orderBy(
            F.desc("missing_pct"), "table_name", "position").limit(TOP_MISSING)


def column_facts(records: DataFrame) -> DataFrame:
    """``table_name, position, column_name, data_type, rows, missing, missing_pct`` of ``table_name, record, fields``.

    Record 1 of every file is its header.  Fields that a short record lacks are missing, and those
    beyond the header are ignored.  A column without any value is text.
    """
    cell = F.col("value")
    present = (F.col("record") > 1) & ~cell.isin(MISSING_TOKENS)
    # The header is a key here: a greatest string would have to be found by sorting all fields.
    facts = records.select("table_name", "record", F.posexplode("fields").alias("place", "value")) \
        .groupBy("table_name", "place", F.when(F.col("record") == 1, cell).alias("header")).agg(
            F.count_if(F.col("record") > 1).alias("records"), F.count_if(present).alias("present"),
            F.min(F.when(present, cell.rlike(INTEGER))).alias("whole"),
            F.min(F.when(present, cell.rlike(INTEGER) | cell.rlike(NUMBER))).alias("numeric"))
    # Every record has a first field, so the fields in first place count the records.
    cells = facts.groupBy("table_name", "place").agg(
        F.max("header").alias("column_name"), F.sum("records").alias("records"), F.sum("present").alias("present"),
        F.min("whole").alias("whole"), F.min("numeric").alias("numeric")) \
        .withColumn("rows", F.max(F.when(F.col("place") == 0, F.col("records"))).over(Window.partitionBy("table_name"))) \
        .where("column_name IS NOT NULL")
    kind = F.when(F.col("whole"), "integer").when(F.col("numeric"), "number").otherwise("text")
    missing = F.col("rows") - F.col("present")
    return cells.select(
        "table_name", (F.col("place") + 1).alias("position"), "column_name", kind.alias("data_type"), "rows",
        missing.alias("missing"), percentage(missing, F.col("rows")).alias("missing_pct"))


def _profile(spark: SparkSession, folder: str, names: list[str]) -> tuple[DataFrame, dict[str, str]]:
    lines = file_lines(spark, [f"{folder}/{name}.csv" for name in names])
    records, torn = csv_records(lines)
    name = F.regexp_extract("path", r"/([^/]+)\.csv(?:/[^/]*)?\z", 1)
    failures = {path.rsplit(".csv", 1)[0].rsplit("/", 1)[-1]: "a quoted field does not end" for path in torn}
    found = column_facts(records.withColumn("table_name", name).where(~F.col("table_name").isin(list(failures))))
    return found.checkpoint(eager=True), failures


def audit_csv_folder(spark: SparkSession, folder: str) -> FolderAudit:
    """Profile every CSV table of ``folder``.

    Entries whose name holds a comma are skipped.  All tables are read together; only if that fails is each read on its
    own, so one unreadable file is reported and the others carry on.
    """
    folder = folder.rstrip("/")
    names = [e.removesuffix(".csv") for e in table_entries(spark, folder, ".csv")]
    try:
        found, failures = _profile(spark, folder, names)
    except Exception as broken:  # whatever a reader raises is a property of some file
        log.warning("reading the tables of %s one by one: %s", folder, str(broken).splitlines()[0])
        found, failures = None, {}
        for name in names:
            try:
                own, torn = _profile(spark, folder, [name])
                found, failures = own if found is None else found.unionByName(own), failures | torn
            except Exception as error:
                failures[name] = str(error).splitlines()[0]
    for name, reason in failures.items():
        log.warning("cannot read table %s: %s", name, reason)
    if found is None:
        found = spark.createDataFrame([], "table_name string, position int, column_name string, data_type string, "
                                          "rows bigint, missing bigint, missing_pct double")
    return FolderAudit(found, failures)
