"""Session settings and the shared work folder for written intermediate results."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
"""Adaptive execution re-plans joins from measured sizes, sizes shuffle partitions from
measured bytes and splits skewed partitions; streaming state lives in RocksDB on local disk
with incremental checkpoints, so de-duplication state is not bounded by executor memory;
checkpointed intermediate tables are removed once no DataFrame refers to them."""


def build_session(master: str | None = None, app_name: str = "tallyward",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; cluster settings given at submit time win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written intermediate tables, job outputs without an explicit destination and
    streaming progress live below it, so they survive the loss of any executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def work_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable per-job, per-input folder below :func:`work_root`.

    The same job over the same input always maps to the same folder, so a rerun replaces
    its earlier output and a restarted stream finds its progress.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return posixpath.join(work_root(spark), "tallyward", job, digest)
