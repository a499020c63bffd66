"""Hourly lab-result counts per test, maintained by a stream.

Every micro-batch stores its results, reduced to their ids, by month of draw.  It then counts the (test, hour)
windows that it touched again, from the stored results of the months concerned.  A re-delivered result counts once,
and a late one updates its hour whenever it arrives, also after a restart.  A result is abnormal if any of its deliveries
says so, so the counts do not depend on the order of arrival.  The stream itself keeps no state: months that receive
nothing cost nothing, however long it runs.

Results and counts of a batch go to ``batch_id=<n>`` folders with overwrite, so a replayed batch replaces its own
output.  The current table is the latest version of every window.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.session import work_dir
from tallyward.sources.tables import read_if_written, read_table, stream_table

SEEN_SCHEMA = "labevent_id bigint, itemid bigint, window_start timestamp_ntz, abnormal boolean"
ROWS_PER_TASK = 1 << 18
"""Results that one task groups at a time, however many arrive together."""
WINDOW = ["itemid", "window_start"]
RESULT_SCHEMA = "itemid bigint, window_start timestamp_ntz, results bigint, abnormal bigint"


def by_window(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with every (itemid, hour) in one task, in as many tasks as its number of ``rows`` needs."""
    return df.repartition(rows // ROWS_PER_TASK + 1, *WINDOW)


def _once(seen: DataFrame) -> DataFrame:
    return seen.groupBy("labevent_id", *WINDOW).agg(F.max("abnormal").alias("abnormal"))


def results_seen(labs: DataFrame) -> DataFrame:
    """``labevent_id, itemid, window_start, abnormal, month`` for every result, once per test and hour."""
    seen = labs.where("labevent_id IS NOT NULL").select(
        "labevent_id", "itemid", F.date_trunc("hour", "charttime").cast("timestamp_ntz").alias("window_start"),
        F.coalesce(F.col("flag") == "abnormal", F.lit(False)).alias("abnormal"))
    return _once(by_window(seen, labs.count())).withColumn("month", F.date_format("window_start", "yyyyMM").cast("int"))


def hourly_counts(seen: DataFrame) -> DataFrame:
    """Distinct results and abnormal results per (itemid, hour) of :func:`results_seen` rows, copies allowed."""
    return _once(seen).groupBy(*WINDOW).agg(
        F.count("labevent_id").alias("results"), F.count_if("abnormal").alias("abnormal"))


def _batch_writer(out_dir: str):
    stored = posixpath.join(out_dir, "results")

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = results_seen(batch)
        seen.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(
            posixpath.join(stored, f"batch_id={batch_id}"))
        every = batch.sparkSession.read.schema(f"{SEEN_SCHEMA}, batch_id bigint, month int").parquet(stored)
        own = every.where(F.col("batch_id") == batch_id)
        months = [r.month for r in own.select("month").distinct().collect()]
        stored_there = every.where(F.col("month").isin(months))
        rows = stored_there.count()
        again = by_window(stored_there, rows).join(by_window(own.select(*WINDOW), rows), WINDOW, "left_semi")
        hourly_counts(again).write.mode("overwrite").parquet(posixpath.join(out_dir, "updates", f"batch_id={batch_id}"))
    return write


def run_hourly_stream(spark: SparkSession, folder: str, out_dir: str,
                      max_files_per_trigger: int | None = 1000, available_now: bool = True):
    schema = read_table(spark, folder, "labevents").schema
    results = stream_table(spark, folder, "labevents", schema, max_files_per_trigger)
    writer = (results.writeStream.foreachBatch(_batch_writer(out_dir))
              .option("checkpointLocation", posixpath.join(out_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _latest(updates: DataFrame) -> DataFrame:
    latest = by_window(updates, updates.count()).groupBy(*WINDOW).agg(
        F.max_by(F.struct("results", "abnormal"), "batch_id").alias("_v"))
    return latest.select("itemid", F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                         F.col("_v.results").alias("results"), F.col("_v.abnormal").alias("abnormal"))


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest version of every (itemid, hour) window written so far.

    Reads the newest snapshot (see :func:`snapshot_counts`) and only the update batches
    written after it, so the read does not grow with the stream's whole history.
    """
    updates = read_if_written(spark, posixpath.join(out_dir, "updates"))
    if updates is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    snapshots = read_if_written(spark, posixpath.join(out_dir, "snapshots"))
    if snapshots is None:
        return _latest(updates)
    upto = snapshots.agg(F.max("upto_batch")).first()[0]
    base = snapshots.where(F.col("upto_batch") == upto).select(
        "itemid", "window_start", "results", "abnormal", F.lit(upto).cast("long").alias("batch_id"))
    newer = updates.where(F.col("batch_id") > upto).select(
        "itemid", "window_start", "results", "abnormal", F.col("batch_id").cast("long"))
    return _latest(base.unionByName(newer))


def snapshot_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Write the current table as a snapshot of all batches so far; return its last batch id.

    Run it now and then beside a long-running stream: later reads start from the snapshot.
    Snapshots are written under ``snapshots/upto_batch=<n>`` and earlier ones stay readable.
    """
    updates = read_if_written(spark, posixpath.join(out_dir, "updates"))
    if updates is None:
        return None
    upto = updates.agg(F.max("batch_id")).first()[0]
    current = current_counts(spark, out_dir)
    current.write.mode("overwrite").parquet(posixpath.join(out_dir, "snapshots", f"upto_batch={upto}"))
    return upto


def lab_hourly_counts_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the counting stream over ``folder``'s lab results until caught up; return the counts."""
    out_dir = out_dir or work_dir(spark, "lab_hourly_counts", folder)
    run_hourly_stream(spark, folder, out_dir)
    return current_counts(spark, out_dir)


LAB_HOURLY_COUNTS_SQL = """
SELECT itemid, date_trunc('hour', charttime) AS window_start, count(DISTINCT labevent_id) AS results,
       count(DISTINCT labevent_id) FILTER (WHERE flag = 'abnormal') AS abnormal
FROM labevents GROUP BY 1, 2
"""
"""The stream's final table stated as one batch query: distinct results per test and hour."""
