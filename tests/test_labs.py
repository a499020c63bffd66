import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.plans.diagnoses import approx_distinct_codes_frame, valid_diagnoses
from tallyward.plans import labs as lab_plans
from tallyward.plans.labs import approx_lab_quantiles_frame, potassium_outliers_frame


def test_approx_distinct_codes_within_five_percent(spark, data_dir):
    for sample in ("odd", "sf0.01", "sf0.1"):
        dx = spark.read.parquet(os.path.join(data_dir, sample, "diagnoses_icd.parquet"))
        exact = {r[0]: r[1] for r in valid_diagnoses(dx).groupBy("icd_version")
                 .agg(F.count_distinct("icd_code")).collect()}
        for r in approx_distinct_codes_frame(dx).collect():
            assert abs(r["distinct_codes"] - exact[r["icd_version"]]) <= 0.05 * exact[r["icd_version"]]


def test_approx_quantiles_rank_error(spark, data_dir):
    labs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labevents.parquet"))
    values = {}
    for r in labs.where("valuenum IS NOT NULL AND NOT isnan(valuenum)").select("itemid", "valuenum").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx_lab_quantiles_frame(labs).collect():
        vals = np.sort(np.array(values[r["itemid"]]))
        n = len(vals)
        assert r["n"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo = np.searchsorted(vals, q, side="left") + 1
            hi = np.searchsorted(vals, q, side="right")
            assert hi >= lo, "reported quantile must be one of the values"
            best = min(abs(rank - p * n) for rank in (lo, hi, min(max(p * n, lo), hi)))
            assert best <= 0.01 * n + 1


def test_potassium_match_ignores_case_and_pools_items(spark):
    items = spark.createDataFrame([(1, "Potassium"), (2, "POTASSIUM, whole blood"), (3, "Sodium"),
                                   (4, None)], "itemid bigint, label string")
    vals = [4.0] * 20 + [9.5]
    labs = spark.createDataFrame([(i, 1 if i % 2 else 2, v) for i, v in enumerate(vals)] +
                                 [(100, 3, 99.0), (101, 4, 99.0), (102, 1, None)],
                                 "labevent_id bigint, itemid bigint, valuenum double")
    r = potassium_outliers_frame(labs, items).first()
    m, s = np.mean(vals), np.std(vals, ddof=1)
    assert r["records"] == 21
    assert abs(r["std"] - s) < 1e-12
    assert r["outliers"] == sum(1 for v in vals if v < m - 3 * s or v > m + 3 * s)
    none = potassium_outliers_frame(labs.where("itemid = 3"), items)
    assert none.count() == 0


@pytest.mark.parametrize("query", ["lab_item_stats", "lab_label_stats", "lab_turnaround"])
def test_quantiles_use_stored_cut_points(spark, data_dir, query):
    """A sketch read twice could cut a group at two different places, so that ranks repeat or are missing."""
    found = getattr(lab_plans, query)(spark, os.path.join(data_dir, "sf0.001"))
    assert "percentile_approx" not in found._jdf.queryExecution().optimizedPlan().toString()
