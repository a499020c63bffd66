"""Ordered row validation: every row goes to exactly one of two outputs.

A rule is a condition that must hold plus the message to record when it does not.  Rules
are tried in order and the first failing one names the error, written as one ``CASE``
expression, so later rules never evaluate on rows an earlier rule rejected.  A rule whose
condition evaluates to NULL counts as failed: a bad row can never slip through on NULL logic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    ok: Column
    message: Column


def first_failure(rules: list[Rule]) -> Column:
    """Message of the first rule that does not hold, NULL when all hold."""
    expr = None
    for rule in rules:
        bad = ~F.coalesce(rule.ok, F.lit(False))
        expr = F.when(bad, rule.message) if expr is None else expr.when(bad, rule.message)
    return expr if expr is not None else F.lit(None).cast("string")


@dataclass(frozen=True)
class SqlRule:
    """A rule as SQL text: a condition that must hold and the message when it does not.

    Wide rule sets written as SQL text become one expression, built with a single call
    into the JVM; they behave exactly like :class:`Rule`.
    """
    ok: str
    message: str


def first_failure_sql(rules: list[SqlRule]) -> str:
    """``CASE`` naming the first rule that does not hold; a NULL condition counts as failed."""
    whens = " ".join(f"WHEN NOT coalesce({r.ok}, false) THEN {r.message}" for r in rules)
    return f"CASE {whens} END" if rules else "CAST(NULL AS STRING)"


def validate(df: DataFrame, rules: list[Rule], error_col: str = "error") -> DataFrame:
    """Add ``error_col``: NULL for rows passing every rule, else the first failure's message."""
    return df.withColumn(error_col, first_failure(rules))


def split_outcomes(validated: DataFrame, error_col: str = "error") -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` halves of a validated frame; together they hold every row once."""
    return (validated.where(F.col(error_col).isNull()),
            validated.where(F.col(error_col).isNotNull()))


def domain_violations(df: DataFrame, column: str, allowed: list) -> DataFrame:
    """Rows whose value is missing or outside ``allowed`` (exact comparison, no folding)."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(*allowed))


def range_violations(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose value lies outside ``[lo, hi]``; a missing value is not a violation."""
    c = F.col(column)
    return df.where((c < lo) | (c > hi))
