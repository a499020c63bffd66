"""Header CSV files as typed tables, with missing-value tokens read as NULL.

Spark's CSV reader knows one null token; exported clinical files use several (``NA``,
``N/A``, ``NULL``, ``NaN``, ``None``, ...).  The files are therefore read with every column
as text, the tokens are mapped to NULL, and each column is cast with ``try_cast`` so a
malformed value becomes NULL instead of failing the job.  Code columns must be declared as
strings: inference would turn ``054`` into 54.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "None", "null", "nan", "#N/A", "n/a", "<NA>"]
"""Field texts treated as missing when a CSV file is loaded as a typed table."""


def scan_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType | str,
             tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Read header CSV files by column name into ``schema``.

    Fields may be quoted with double quotes (a doubled quote is one quote).  Columns of the
    schema missing from a file are NULL, extra file columns are dropped.
    """
    target = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    text = (spark.read.option("header", "true").option("escape", '"').option("quote", '"')
            .option("multiLine", "false").option("mode", "PERMISSIVE").csv(paths))
    present = set(text.columns)
    cols = []
    for f in target.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        raw = F.col(f"`{f.name}`")
        value = F.when(~raw.isin(*tokens), raw)
        if isinstance(f.dataType, T.StringType):
            cols.append(value.alias(f.name))
        else:
            cols.append(F.trim(value).try_cast(f.dataType).alias(f.name))
    return text.select(*cols)
