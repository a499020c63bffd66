import math

import pytest
from pyspark.sql import functions as F

from tallyward.functions.text import (
    int_literal_digits, int_literal_in_range, is_digits, is_int_literal, normalize_text,
    pad_left, pad_right, percent, round1, rounded_ratio, strip_ws, to_number,
)

STRIP_CASES = [" a ", "\ta\t", " x　", "\x0b\x1cy\x1f", "", "   ", "a b", " z "]
DIGIT_CASES = ["123", "", " 1", "１２３", "٤٢", "²", "1.0", "12a", "x", "①"]
INT_CASES = ["40", " 40 ", "+5", "-0", "-5", "007", "1_000", "_1", "1__0", "1_", "40.0", "abc", "",
             "４０", "٤٠", "²", "99999999999999999999", "- 5", "\t121\n", "0", "120", "-000"]


def _py_int(s):
    try:
        return int(s)
    except ValueError:
        return None


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strip_matches_python(spark):
    assert _one(spark, STRIP_CASES, strip_ws) == [s.strip() for s in STRIP_CASES]


def test_normalize_upper(spark):
    assert _one(spark, [" f ", "m", "é", "Female"], lambda c: normalize_text(c, upper=True)) == \
        ["F", "M", "É", "FEMALE"]


def test_is_digits_matches_python(spark):
    assert _one(spark, DIGIT_CASES, is_digits) == [bool(s) and s.isdigit() for s in DIGIT_CASES]
    assert _one(spark, [None], is_digits) == [False]


def test_int_literal_matches_python(spark):
    got = _one(spark, INT_CASES, is_int_literal)
    assert got == [_py_int(s) is not None for s in INT_CASES]
    valid = [s for s in INT_CASES if _py_int(s) is not None]
    assert _one(spark, valid, int_literal_digits) == [str(_py_int(s)) for s in valid]
    assert _one(spark, valid, lambda c: int_literal_in_range(c, 0, 120)) == \
        [0 <= _py_int(s) <= 120 for s in valid]


NUMBER_CASES = {"4.1": 4.1, " -2 ": -2.0, "1e3": 1000.0, "4.": 4.0, ".5": 0.5, "+1E-2": 0.01,
                None: None, "": None, "NaN": None, "inf": None, "<0.5": None, "___": None,
                "NEG": None, "1d": None, "1.2.3": None, "2+": None, ">1000": None, "e3": None}


def test_to_number(spark):
    keys = list(NUMBER_CASES)
    assert _one(spark, keys, to_number) == [NUMBER_CASES[k] for k in keys]


@pytest.mark.parametrize("value", [0.25, 0.35, 61.75, 45.15, 0.05, 2.675, 1 / 3, -0.04, 31.0, 12.25])
def test_round1_like_python(spark, value):
    got = spark.range(1).select(round1(F.lit(value)).alias("r")).first()["r"]
    assert got == round(value, 1)


def test_ratio_and_percent_guard_zero(spark):
    row = spark.range(1).select(
        rounded_ratio(F.lit(0), F.lit(0)).alias("a"), percent(F.lit(1), F.lit(0)).alias("b"),
        rounded_ratio(F.lit(2471), F.lit(40)).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == (0.0, 0.0, round(2471 / 40, 1))


def test_padding_never_truncates(spark):
    row = spark.range(1).select(pad_left(F.lit("4019"), 8).alias("a"), pad_right(F.lit("9"), 2).alias("b"),
                                pad_left(F.lit("1234567890"), 8).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == ("    4019", "9 ", "1234567890")
    assert not math.isnan(0.0)


def test_digits_reject_a_final_line_break(spark):
    from tallyward.functions.text import is_digits, is_digits_sql
    df = spark.createDataFrame([("123",), ("123\r",), ("123\n",), ("123\u0085",), ("123\u2028",)], "t string")
    for rule in (df.select(is_digits(df.t)), df.selectExpr(is_digits_sql("t"))):
        assert [r[0] for r in rule.collect()] == [True, False, False, False, False]
