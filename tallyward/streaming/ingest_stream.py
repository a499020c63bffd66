"""Continuous validation of landing lines with Structured Streaming.

The line table is read as an append-only file stream.  Every micro-batch is validated once,
with the same rules as the batch job, and appended to these tables:

* ``accepted/<feed>`` - accepted records of one feed, see :func:`accepted_records`;
* ``dead_letters/<feed>`` - ``source, file, line_no, error, record`` of its rejected lines, see
  :func:`dead_letter_records`;
* ``outcomes`` - ``source, file, line_no, error`` of every data line, see :func:`outcomes`.

Each micro-batch overwrites its own ``batch_id=<n>`` folder of every table, so re-running a batch after a
failure replaces what it wrote before; together with the stream's checkpoint (committed
only after the batch succeeded) every line lands exactly once, however often the query is
stopped and restarted.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.plans.ingest import OUTPUT_COLUMNS, duck_validated_sql, validate_all_records
from tallyward.session import work_dir
from tallyward.sources.feeds import FEEDS, Feed
from tallyward.sources.sinks import dead_letter_record
from tallyward.sources.tables import read_if_written, read_table, stream_table

OUTCOME_SCHEMA = "source string, file string, line_no bigint, error string"


def _accepted(validated: DataFrame, feed: Feed) -> DataFrame:
    return validated.where((F.col("source") == feed.name) & F.col("accepted")).select(
        "file", "line_no", *OUTPUT_COLUMNS[feed.name])


def _rejected(validated: DataFrame, feed: Feed) -> DataFrame:
    return validated.where((F.col("source") == feed.name) & ~F.col("accepted")).select(
        "source", "file", "line_no", "error", dead_letter_record().alias("record"))


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        def store(rows: DataFrame, *table: str) -> None:
            rows.write.mode("overwrite").parquet(posixpath.join(out_dir, *table, f"batch_id={batch_id}"))

        validated = validate_all_records(batch).persist()
        try:
            for feed in FEEDS:
                store(_accepted(validated, feed), "accepted", feed.name)
                store(_rejected(validated, feed), "dead_letters", feed.name)
            store(validated.select("source", "file", "line_no", "error"), "outcomes")
        finally:
            validated.unpersist()
    return write


def run_ingest_stream(spark: SparkSession, folder: str, out_dir: str,
                      max_files_per_trigger: int | None = 1000, available_now: bool = True):
    """Start (or resume) the validating stream over the line table of ``folder``.

    With ``available_now`` the query processes everything present and stops; otherwise it
    keeps running and the caller owns the returned query handle.
    """
    schema = read_table(spark, folder, "csv_lines").schema
    stream = stream_table(spark, folder, "csv_lines", schema, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_batch_writer(out_dir))
              .option("checkpointLocation", posixpath.join(out_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line the stream has validated so far: ``source, file, line_no, error``."""
    lines = read_if_written(spark, posixpath.join(out_dir, "outcomes"))
    if lines is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return lines.drop("batch_id")


def accepted_records(spark: SparkSession, out_dir: str, feed: Feed) -> DataFrame:
    """Accepted records of one feed written so far."""
    return spark.read.parquet(posixpath.join(out_dir, "accepted", feed.name)).drop("batch_id")


def dead_letter_records(spark: SparkSession, out_dir: str, feed: Feed) -> DataFrame:
    """Dead letters of one feed written so far: ``source, file, line_no, error, record``."""
    return spark.read.parquet(posixpath.join(out_dir, "dead_letters", feed.name)).drop("batch_id")


def streaming_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate the line table of ``folder`` as a stream until caught up; return all outcomes."""
    out_dir = out_dir or work_dir(spark, "streaming_ingest", folder)
    run_ingest_stream(spark, folder, out_dir)
    return outcomes(spark, out_dir)


STREAMING_INGEST_SQL = duck_validated_sql() + """
SELECT source, file, line_no, error FROM v
"""
"""The stream's final table stated as one batch query over the whole line table."""
