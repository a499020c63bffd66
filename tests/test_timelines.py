"""Time-based checks at their exact borders; all stays and results are made up for the tests."""

import datetime as dt
import random

from tallyward.plans import timelines

START = dt.datetime(2150, 1, 1)
STAYS = ("subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, deathtime timestamp_ntz, "
         "hospital_expire_flag int, admission_type string")


def hours(n):
    return START + dt.timedelta(hours=n)


def stays(spark, rows):
    """``(patient, stay, admitted, discharged)`` in hours."""
    return spark.createDataFrame([(p, h, hours(a), hours(b), None, 0, "X") for p, h, a, b in rows], STAYS)


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    rows = []
    for stay in range(600):  # short times, so that many stays touch, last no time, or end before they start
        start = rng.randrange(40)
        rows.append((rng.randrange(60), stay, start, start + rng.randrange(-2, 6)))
    expected = {(p, h) for p, h, a, b in rows for q, g, c, d in rows if p == q and h != g and a < d and c < b}
    found = timelines.overlapping_stays(stays(spark, rows + rows[:50])).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_jumps_with_ties_and_redeliveries(spark):
    rows = [(1, 7, 5, 0, 10.0), (2, 7, 5, 1, None), (3, 7, 5, 1, 50.0), (3, 7, 5, 1, 50.0), (5, 7, 5, 1, 9.0),
            (4, 7, 5, 1, 45.1), (6, 7, 6, 2, 900.0), (7, 7, 5, 3, float("nan")), (8, 7, 5, 4, 1.8)]
    labs = spark.createDataFrame([(i, p, t, hours(h), v) for i, p, t, h, v in rows],
                                 "labevent_id long, subject_id long, itemid long, charttime timestamp_ntz, valuenum double")
    found = sorted((r.labevent_id, r.previous_labevent_id, r.ratio) for r in timelines.lab_delta_frame(labs).collect())
    assert found == [(3, 1, 5.0), (5, 4, 9.0 / 45.1), (8, 5, 1.8 / 9.0)]


def test_risk_ranks_readmitted_stays_higher(spark, data_dir, scratch):
    from pyspark.ml import PipelineModel

    from tallyward.plans import readmission_risk as risk

    tables = [spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("patients", "admissions", "diagnoses_icd")]
    rows = risk.readmission_risk_job(*tables, scratch).toPandas()
    assert len(rows) == tables[1].where("hospital_expire_flag = 0").count() and rows.risk.between(0, 1).all()
    ranks = rows.risk.rank()
    back = rows.readmitted
    n = back.sum()
    higher = (ranks[back].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))
    assert higher >= 0.57 and abs(rows.risk.mean() / back.mean() - 1) < 0.1
    later = risk.discharges(*tables).limit(5)
    assert risk.score_risk(later, PipelineModel.load(f"{scratch}/model"), 0.0).where("risk > 0").count() == 5
    empty = risk.readmission_risk_job(tables[0], tables[1].limit(0), tables[2], f"{scratch}/none")
    assert empty.count() == 0
