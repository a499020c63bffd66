"""Streams fed with several landing files, stopped and restarted between arrivals."""

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyward.plans.ingest import validate_all
from tallyward.sources.feeds import LOOKUP, PATIENTS
from tallyward.streaming.ingest_stream import (
    accepted_records, dead_letter_records, outcomes, run_ingest_stream,
)
from tallyward.streaming import lab_counts
from tallyward.streaming.lab_counts import current_counts, run_hourly_stream

LINE_SCHEMA = "file string, line_no bigint, line string"


def _land(spark, folder, name, part, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, f"{name}.parquet"))


def test_ingest_stream_resumes_without_loss_or_repeats(spark, scratch):
    land, out = os.path.join(scratch, "land"), os.path.join(scratch, "out")
    # Made-up feed lines arriving in three files.
    first = [("hosp/patients/a.csv", 1, "h"), ("hosp/patients/a.csv", 2, "1,F,40,2100,g,"),
             ("hosp/patients/a.csv", 3, "2,Q,40,2100,g,")]
    second = [("hosp/diagnoses_icd/b.csv", 1, "h"), ("hosp/diagnoses_icd/b.csv", 2, "1,10,1,A01,10"),
              ("hosp/diagnoses_icd/b.csv", 3, "1,10,2,,10")]
    third = [("hosp/d_icd_diagnoses.csv", 1, "h"), ("hosp/d_icd_diagnoses.csv", 2, "A01,10,Title"),
             ("hosp/d_icd_diagnoses.csv", 3, "A02,12,Title")]
    _land(spark, land, "csv_lines", 0, first, LINE_SCHEMA)
    run_ingest_stream(spark, land, out, max_files_per_trigger=1)
    assert outcomes(spark, out).count() == 2
    _land(spark, land, "csv_lines", 1, second, LINE_SCHEMA)
    _land(spark, land, "csv_lines", 2, third, LINE_SCHEMA)
    run_ingest_stream(spark, land, out, max_files_per_trigger=1)
    run_ingest_stream(spark, land, out, max_files_per_trigger=1)
    got = sorted(map(tuple, outcomes(spark, out).collect()), key=str)
    batch = validate_all(spark.read.parquet(os.path.join(land, "csv_lines.parquet"))) \
        .select("source", "file", "line_no", "error")
    assert got == sorted(map(tuple, batch.collect()), key=str)
    assert len(got) == 6
    assert {r[3] for r in got} == {None, "Invalid gender: Q", "Missing icd_code", "Invalid icd_version: 12"}
    dead = dead_letter_records(spark, out, PATIENTS).collect()
    assert [r["record"] for r in dead] == ["Error: Invalid gender: Q | Line: 2,Q,40,2100,g,"]
    assert accepted_records(spark, out, LOOKUP).collect()[0]["long_title"] == "Title"
    assert accepted_records(spark, out, PATIENTS).count() == 1


def test_hourly_counts_count_redeliveries_once_and_late_results(spark, scratch):
    land, out = os.path.join(scratch, "land"), os.path.join(scratch, "out")
    rows1 = [(1, 7, "2150-01-01 10:05:00", None), (2, 7, "2150-01-01 10:59:00", "abnormal"),
             (3, 8, "2150-01-01 11:00:00", None)]
    rows2 = [(1, 7, "2150-01-01 10:05:00", None), (4, 7, "2150-01-01 10:30:00", "abnormal"),
             (5, 7, "2149-12-31 23:59:00", None)]

    def frame(rows):
        return spark.createDataFrame(rows, "labevent_id bigint, itemid bigint, charttime string, flag string") \
            .select("labevent_id", "itemid", F.to_timestamp_ntz("charttime").alias("charttime"), "flag")

    frame(rows1).coalesce(1).write.mode("append").parquet(os.path.join(land, "labevents.parquet"))
    run_hourly_stream(spark, land, out)
    frame(rows2).coalesce(1).write.mode("append").parquet(os.path.join(land, "labevents.parquet"))
    run_hourly_stream(spark, land, out)
    run_hourly_stream(spark, land, out)
    got = {(r["itemid"], str(r["window_start"])): (r["results"], r["abnormal"])
           for r in current_counts(spark, out).collect()}
    assert got == {(7, "2150-01-01 10:00:00"): (3, 2), (8, "2150-01-01 11:00:00"): (1, 0),
                   (7, "2149-12-31 23:00:00"): (1, 0)}
    assert dict(current_counts(spark, out).dtypes)["window_start"] == "timestamp_ntz"


def test_hourly_counts_equal_batch_sql_on_sample(spark, data_dir, scratch):
    from oracle import assert_same_rows, duck
    from tallyward.streaming.lab_counts import LAB_HOURLY_COUNTS_SQL, lab_hourly_counts_stream
    folder = os.path.join(data_dir, "odd")
    out = lab_hourly_counts_stream(spark, folder, os.path.join(scratch, "lh"))
    assert_same_rows(out, duck(folder), LAB_HOURLY_COUNTS_SQL)
    assert not os.path.exists(os.path.join(scratch, "lh", "_checkpoint", "state"))


def test_snapshot_then_more_batches_gives_same_counts(spark, scratch):
    from tallyward.streaming.lab_counts import snapshot_counts
    land, out = os.path.join(scratch, "land"), os.path.join(scratch, "out")

    def land_rows(rows):
        spark.createDataFrame(rows, "labevent_id bigint, itemid bigint, charttime string, flag string") \
            .select("labevent_id", "itemid", F.to_timestamp_ntz("charttime").alias("charttime"), "flag") \
            .coalesce(1).write.mode("append").parquet(os.path.join(land, "labevents.parquet"))

    land_rows([(1, 7, "2150-01-01 10:05:00", None), (2, 7, "2150-01-01 10:10:00", "abnormal")])
    run_hourly_stream(spark, land, out)
    assert snapshot_counts(spark, out) == 0
    land_rows([(3, 7, "2150-01-01 10:20:00", None), (1, 7, "2150-01-01 10:05:00", None),
               (4, 9, "2150-01-02 00:00:00", "abnormal")])
    run_hourly_stream(spark, land, out)
    got = {(r["itemid"], str(r["window_start"])): (r["results"], r["abnormal"])
           for r in current_counts(spark, out).collect()}
    assert got == {(7, "2150-01-01 10:00:00"): (3, 1), (9, "2150-01-02 00:00:00"): (1, 1)}


def test_streams_read_files_with_old_dates(spark, scratch):
    land, out = os.path.join(scratch, "land"), os.path.join(scratch, "out")
    _land(spark, land, "csv_lines", 0, [("hosp/patients/a.csv", 2, "1,F,40,2100,g,")], LINE_SCHEMA)
    run_ingest_stream(spark, land, out)
    folder = os.path.join(land, "csv_lines.parquet")
    known = set(os.listdir(folder))
    _land(spark, land, "csv_lines", 1, [("hosp/patients/a.csv", 3, "2,F,40,2100,g,")], LINE_SCHEMA)
    for name in set(os.listdir(folder)) - known:
        os.utime(os.path.join(folder, name), (time.time() - 30 * 86400,) * 2)
    run_ingest_stream(spark, land, out)
    assert sorted(r.line_no for r in outcomes(spark, out).collect()) == [2, 3]


def test_damaged_stream_output_is_an_error(spark, scratch):
    assert outcomes(spark, scratch).count() == 0
    os.makedirs(os.path.join(scratch, "outcomes", "batch_id=0"))
    with open(os.path.join(scratch, "outcomes", "batch_id=0", "part-0.parquet"), "w") as fh:
        fh.write("not a table")  # deliberately damaged for the test
    with pytest.raises(Exception):
        outcomes(spark, scratch).count()


@pytest.mark.parametrize("flags", [(None, "abnormal"), ("abnormal", None)])
def test_redelivery_with_another_flag_counts_alike_in_any_order(spark, scratch, flags):
    land, out = os.path.join(scratch, "land"), os.path.join(scratch, "out")
    for flag in flags:
        _land(spark, land, "labevents", 0, [(1, 7, datetime(2150, 1, 1, 10, 5), flag)],
              "labevent_id bigint, itemid bigint, charttime timestamp_ntz, flag string")
        run_hourly_stream(spark, land, out)
    assert [(r["results"], r["abnormal"]) for r in current_counts(spark, out).collect()] == [(1, 1)]


def test_tasks_grow_in_number_with_the_results(spark, monkeypatch):
    monkeypatch.setattr(lab_counts, "ROWS_PER_TASK", 10)
    labs = spark.range(100).selectExpr("id AS labevent_id", "id % 9 AS itemid", "'abnormal' AS flag",
                                       "TIMESTAMP_NTZ'2150-01-01 10:30:00' + make_dt_interval(0, id % 5) AS charttime")
    seen = lab_counts.results_seen(labs)
    assert seen.rdd.getNumPartitions() == 11
    assert lab_counts.hourly_counts(seen.unionByName(seen)).agg(F.sum("results"), F.sum("abnormal")).first() == (100, 100)
