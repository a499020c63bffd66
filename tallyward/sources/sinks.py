"""Text outputs: dead-letter records and the ordered report file.

Both are written with ``mode("overwrite")`` so a rerun replaces earlier results instead
of adding to them.  Dead letters stay sharded (one part file per task) because their
volume grows with the input; the report is a few dozen lines and is written as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dead_letter_record(error: str = "error", line: str = "line"):
    """``Error: <message> | Line: <raw line>``, one record per rejected line."""
    return F.concat(F.lit("Error: "), F.col(error), F.lit(" | Line: "), F.col(line))


def write_dead_letters(rejected: DataFrame, path: str, record: str = "record") -> None:
    """Write one text line per rejected record; an empty input leaves an empty output."""
    rejected.select(record).write.mode("overwrite").text(path)


def write_report(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` rows as one text file in ``line_no`` order."""
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").text(path))
