"""Small helpers the operators share: column clashes, durable intermediates, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.session import work_root

HASH_STEPS = 1 << 20
"""Resolution of the hash that picks sample rows."""


def other_columns(df: DataFrame, taken: list[str]) -> list[str]:
    """Columns of ``df`` that do not clash, in any case, with the names in ``taken``."""
    names = {t.lower() for t in taken}
    return [c for c in df.columns if c.lower() not in names]


def free_name(key: str, taken: list[str]) -> str:
    """The name ``key`` has in a result that also has the columns ``taken``: its own, or ``key`` if that clashes."""
    return "key" if key.lower() in taken else key


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    Later steps read the stored rows, so values that depend on row order or on
    partitioning stay the same when an executor is lost and its tasks run again.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)


def labelled_sample(df: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label value, picked by a hash of ``key``.

    Rows without a label are left out.  Labels are class names, a few hundred at most, so
    their counts fit on the driver.  A label with fewer rows keeps all of them.
    """
    known = df.where(F.col(label).isNotNull())
    share = None
    for value, n in known.groupBy(label).count().collect():
        if n > per_label:
            steps = max(1, round(HASH_STEPS * per_label / n))
            rule = F.when(F.col(label) == F.lit(value), F.lit(steps)) if share is None \
                else share.when(F.col(label) == F.lit(value), F.lit(steps))
            share = rule
    if share is None:
        return known
    return known.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(HASH_STEPS))
                       < share.otherwise(F.lit(HASH_STEPS)))
