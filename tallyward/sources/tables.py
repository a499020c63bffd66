"""Reading tables from a folder of Parquet tables, and discovering which tables exist."""

from __future__ import annotations

import logging
import os
import posixpath
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MAX_FILE_AGE = "36500d"
"""Streams take files that are up to a century older than the newest one."""

HOSPITAL_TABLES = ["patients", "admissions", "diagnoses_icd", "d_icd_diagnoses",
                   "labevents", "d_labitems", "csv_lines"]
"""The hospital extract's tables: five clinical tables, two dictionaries, raw feed lines."""


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder laid out as ``<folder>/<name>.parquet`` (file or directory)."""
    return spark.read.parquet(table_path(folder, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when the path does not exist; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_table(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only file stream over one table of ``folder``.

    A table stored as a directory streams its part files as they arrive.  A table stored
    as a single local file is streamed from its folder with a file-name filter, because
    the file source needs a directory to watch.

    Files are read however old they are: by default the file source skips, without an
    error, files a week older than the newest one, such as copies that keep their date.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = re.sub(r"^file:", "", path)
    if not re.match(_SCHEME, path) or path.startswith("file:"):
        if os.path.isfile(local):
            return reader.option("pathGlobFilter", posixpath.basename(local)).parquet(
                posixpath.dirname(local))
    return reader.parquet(path)


def table_entries(spark: SparkSession, folder: str, suffix: str = ".parquet") -> list[str]:
    """Names of the top-level entries ``<name><suffix>`` of ``folder``, each a file or a folder of part files.

    Listing uses the ``binaryFile`` source with only the ``path`` column selected, so no file content is read, and only
    distinct table names reach the driver.  Paths containing a comma are skipped.
    """
    root = folder.rstrip("/")
    plain_root = _plain(root)
    depth = len(plain_root.split("/"))
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", "true")
               .option("pathGlobFilter", f"*{suffix}")
               .load(root)
               .select("path"))
    plain = F.regexp_replace(F.col("path"), _SCHEME, "")
    below_root = F.substring(plain, len(plain_root) + 2, 1 << 30)
    entries = listing.where(~below_root.contains(",")).select(F.element_at(F.split(plain, "/"), depth + 1).alias("entry"))
    return sorted(r["entry"] for r in entries.where(F.col("entry").endswith(suffix)).distinct().collect())


def relative_path(path: Column, folder: str) -> Column:
    """Where a file lies below ``folder``; both may name the same place with or without scheme and host."""
    return F.substring(F.regexp_replace(path, _SCHEME, ""), len(_plain(folder)) + 2, 1 << 30)


def discover_tables(spark: SparkSession, folder: str, names: list[str] | None = None,
                    suffix: str = ".parquet") -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Find every table in ``folder`` (see :func:`table_entries`) and open it.

    Returns ``(tables, failures)``: tables that opened, and for each table that could not be read, the error text;
    unreadable tables are logged and the rest carry on.  ``names`` limits the result to those tables.
    """
    tables: dict[str, DataFrame] = {}
    failures: dict[str, str] = {}
    for entry in table_entries(spark, folder, suffix):
        name = entry[: -len(suffix)]
        if names is not None and name not in names:
            continue
        try:
            df = spark.read.parquet(posixpath.join(folder.rstrip("/"), entry))
            df.schema  # reading the footer surfaces a corrupt or non-Parquet file here
            tables[name] = df
        except Exception as exc:  # any reader failure is reported, not raised
            failures[name] = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
            log.warning("cannot read table %s: %s", name, failures[name])
    return tables, failures


_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _plain(path: str) -> str:
    """The path part of a location, without scheme and authority; local paths made absolute."""
    stripped = re.sub(_SCHEME, "", path)
    if stripped == path and not path.startswith("/"):
        stripped = os.path.abspath(path)
    return stripped.rstrip("/") or "/"
