"""Distribution operators against NumPy on small frames built here, odd cases included."""

import math

import numpy as np
import pytest

from tallyward.operators.aggregates import describe, duplicate_count, month_counts
from tallyward.operators.distributions import (
    box_stats, correlation_groups, density, histogram, letter_values, pooled_sigma_outliers,
)
from tallyward.operators.quantiles import exact_quantiles
from pyspark.sql import functions as F


def _frame(spark, groups_values):
    rows = [(g, None if v is None else float(v)) for g, vals in groups_values.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


def _q(vals, p):
    return float(np.quantile(np.array(vals, dtype=float), p, method="linear"))


def test_exact_quantiles_with_hot_group_and_few_splits(spark):
    rng = np.random.default_rng(7)
    hot = list(rng.integers(0, 50, 3000)) + list(rng.normal(5, 2, 500).round(3))
    data = {"hot": hot, "small": [1, 2, 3, 10], "one": [4.5], "dups": [2, 2, 2, 2, 9],
            "nulls": [None, 1.0, None, 3.0]}
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: (r["n"], list(r["quantiles"]))
           for r in exact_quantiles(_frame(spark, data), ["g"], "v", probs, splits=4).collect()}
    for g, vals in data.items():
        clean = [v for v in vals if v is not None]
        n, qs = got[g]
        assert n == len(clean)
        assert qs == pytest.approx([_q(clean, p) for p in probs], rel=1e-12, abs=1e-12)


def test_quantiles_independent_of_partitioning(spark):
    df = _frame(spark, {"a": list(range(101)), "b": [5] * 40 + [7] * 3})
    one = sorted(map(tuple, exact_quantiles(df.coalesce(1), ["g"], "v", [0.3]).collect()))
    many = sorted(map(tuple, exact_quantiles(df.repartition(13), ["g"], "v", [0.3]).collect()))
    assert one == many


def test_describe_matches_numpy_and_handles_empty(spark):
    rows = [(1, 2.0), (2, None), (3, 4.0), (10, 4.0)]
    df = spark.createDataFrame(rows, "a int, b double").withColumn("c", F.lit(None).cast("double"))
    got = {r["measure"]: r for r in describe(df, ["a", "b", "c"]).collect()}
    a = [1, 2, 3, 10]
    assert got["a"]["n"] == 4 and got["a"]["q25"] == 1.75 and got["a"]["q75"] == 4.75
    assert got["a"]["std"] == pytest.approx(np.std(a, ddof=1))
    assert got["b"]["n"] == 3 and got["b"]["q50"] == 4.0
    assert got["c"]["n"] == 0 and got["c"]["mean"] is None and got["c"]["q50"] is None


def test_histogram_edges_and_constant_column(spark):
    vals = [0, 1, 1, 2, 3, 5, 8, 13, 21, 34, None]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    rows = histogram(df, "v", 15).orderBy("bin").collect()
    counts, edges = np.histogram([v for v in vals if v is not None], bins=15)
    assert [r["n"] for r in rows] == list(counts)
    assert [r["bin_start"] for r in rows] == pytest.approx(list(edges[:-1]))
    const = histogram(spark.createDataFrame([(7,), (7,)], "v int"), "v", 15).orderBy("bin").collect()
    assert const[0]["bin_start"] == 6.5 and const[-1]["bin_end"] == 7.5
    assert sum(r["n"] for r in const) == 2
    assert histogram(spark.createDataFrame([(None,)], "v int"), "v").count() == 0


def test_density_matches_direct_sum(spark):
    vals = [20, 25, 25, 40, 61, 62, 90]
    rows = density(spark.createDataFrame([(v,) for v in vals], "v int"), "v", 200).orderBy("point").collect()
    n, s = len(vals), np.std(vals, ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(min(vals), max(vals), 200)
    expect = [np.exp(-((x - np.array(vals)) / h) ** 2 / 2).sum() / math.sqrt(2 * math.pi) / (n * h) for x in xs]
    assert [r["density"] for r in rows] == pytest.approx(expect, rel=1e-9)
    assert density(spark.createDataFrame([(3,), (3,)], "v int"), "v").count() == 0


def test_box_stats_whiskers_are_observations(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    r = box_stats(_frame(spark, {"x": vals}), ["g"], "v").first()
    q1, q3 = _q(vals, 0.25), _q(vals, 0.75)
    iqr = q3 - q1
    assert (r["q1"], r["median"], r["q3"]) == (q1, _q(vals, 0.5), q3)
    assert r["upper_whisker"] == max(v for v in vals if v <= q3 + 1.5 * iqr)
    assert r["lower_whisker"] == min(v for v in vals if v >= q1 - 1.5 * iqr)
    assert r["outliers"] == 1


def test_letter_values_depth_and_bounds(spark):
    vals = list(range(1, 101)) + [1000]
    rows = letter_values(_frame(spark, {"x": vals}), ["g"], "v").orderBy("level").collect()
    k = max(int(math.floor(math.log2(len(vals)))) - 3, 1)
    assert [r["level"] for r in rows] == list(range(1, k + 1))
    for r in rows:
        p = 2.0 ** -(r["level"] + 1)
        assert r["lower"] == pytest.approx(_q(vals, p)) and r["upper"] == pytest.approx(_q(vals, 1 - p))
        assert r["median"] == _q(vals, 0.5)
    lo, hi = rows[-1]["lower"], rows[-1]["upper"]
    assert rows[0]["outliers"] == sum(1 for v in vals if v < lo or v > hi)


def test_pooled_sigma_outliers_single_and_many(spark):
    vals = [5.0] * 30 + [50.0]
    r = pooled_sigma_outliers(spark.createDataFrame([(v,) for v in vals], "v double"), "v").first()
    m, s = np.mean(vals), np.std(vals, ddof=1)
    assert r["n"] == 31 and r["std"] == pytest.approx(s)
    assert r["outliers"] == sum(1 for v in vals if v < m - 3 * s or v > m + 3 * s)
    one = pooled_sigma_outliers(spark.createDataFrame([(1.0,)], "v double"), "v").first()
    assert one["std"] is None and one["outliers"] == 0
    assert pooled_sigma_outliers(spark.createDataFrame([], "v double"), "v").count() == 0


def test_correlation_groups_keep_empty_groups(spark):
    df = spark.createDataFrame([(1, 2, True), (2, 4, True), (3, 7, True), (5, 1, None)],
                               "x int, y int, d boolean")
    got = {r["group_name"]: (r["n"], r["pearson"]) for r in correlation_groups(
        df, "x", "y", {"all": F.lit(True), "dead": F.col("d"), "alive": ~F.col("d")}).collect()}
    assert got["dead"][1] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1])
    assert got["alive"] == (0, None)
    assert got["all"][0] == 4


def test_month_counts_always_twelve(spark):
    df = spark.createDataFrame([("2105-01-03",), ("2150-01-20",), ("2199-12-31",), (None,)], "d string") \
        .select(F.to_date("d").alias("d"))
    rows = month_counts(df, "d").orderBy("month").collect()
    assert [r["n"] for r in rows] == [2] + [0] * 10 + [1]
    assert [r["month_name"] for r in rows][:3] == ["Jan", "Feb", "Mar"]


def test_histogram_and_density_on_empty_input(spark):
    empty = spark.createDataFrame([], "v int")
    assert histogram(empty, "v").count() == 0
    assert density(empty, "v").count() == 0
    assert pooled_sigma_outliers(empty, "v").count() == 0


def test_constant_columns_and_empty_tables(spark):
    from pyspark.sql import functions as F
    from tallyward.operators.aggregates import describe
    from tallyward.operators.distributions import correlation_groups
    df = spark.createDataFrame([(50, 1), (50, 2), (50, 4)], "age int, visits int")
    row = correlation_groups(df, "age", "visits", {"all": F.lit(True)}).first()
    assert (row.n, row.pearson) == (3, None)
    empty = describe(df.limit(0), ["age", "visits"]).collect()
    assert sorted((r.measure, r.n, r["mean"]) for r in empty) == [("age", 0, None), ("visits", 0, None)]


def test_only_rows_that_may_repeat_are_moved(spark):
    """The filter is broadcast whatever its input's size, and rows that share a fingerprint are still told apart."""
    rows = [(i, None if i % 3 else "x") for i in range(40)] + [(1, None), (1, None), (3, "x")]
    df = spark.createDataFrame(rows, "a int, b string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for fingerprint in (None, F.col("a").cast("long") % 7 - 3):
            counted = duplicate_count(df, fingerprint)
            assert "BroadcastHashJoin" in counted._jdf.queryExecution().executedPlan().toString()
            assert tuple(counted.first()) == (43, 40, 3)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
