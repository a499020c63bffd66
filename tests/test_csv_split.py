"""The Spark CSV split against Python's csv module, an independent implementation."""

import csv

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.functions.csv_fields import split_csv

EDGE_LINES = [
    "", " ", ",", "a,b,c", "a,b,", '"a,b",c', '"a""b",c', '"b"x,c', 'a"b,c', '"abc,def',
    '"a""', '"a"""b', '"a" "b",c', ',,,', '"",""', '""', '"', 'x,"y,z"w,"', "1,10,2, ,10",
    'A01,10,"Fever, ""mild"""', "10106937;20379405;33;I10;10", "１００,F,1,2,g,",
]


def _python_split(line):
    return next(csv.reader([line]), [])


def _spark_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", split_csv(df["line"]).alias("f")).collect()}
    return [got[i] for i in range(len(lines))]


def test_edge_lines_match_python(spark):
    assert _spark_split(spark, EDGE_LINES) == [_python_split(s) for s in EDGE_LINES]


def test_null_line_gives_null(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(split_csv(df["line"])).first()[0] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"\t9é', max_size=12), min_size=1, max_size=30))
def test_random_lines_match_python(spark, lines):
    assert _spark_split(spark, lines) == [_python_split(s) for s in lines]
