import os

import pytest

from tallyward.plans import jobs, patients
from tallyward.plans.ingest import validate_all
from tallyward.plans.report import profile_csv_files, profiling_report_job
from tallyward.sources.feeds import DIAGNOSES, LOOKUP, PATIENTS, scan_lines


def test_csv_files_give_the_same_as_their_line_table(spark, data_dir, scratch):
    table = spark.read.parquet(os.path.join(data_dir, "odd", "csv_lines.parquet"))
    texts = {PATIENTS: [], DIAGNOSES: [], LOOKUP: []}
    for feed, lines in texts.items():
        rows = table.where(table.file.startswith(feed.prefix) & (table.line_no > 1)).collect()
        # Made-up file: a header, the sample's lines, blank ones and one with a carriage return.
        lines += ["header", "", *(r.line for r in rows if "\n" not in r.line and "\r" not in r.line), "", "1,F\r"]
        with open(os.path.join(scratch, f"{feed.name}.csv"), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    files = {feed: os.path.join(scratch, f"{feed.name}.csv") for feed in texts}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        read = scan_lines(spark, files)
        got = {(r.source, r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(feed.name, i): line.removesuffix("\r")
                   for feed, lines in texts.items() for i, line in enumerate(lines, 1)}
    same = spark.createDataFrame([(feed.prefix, i, line.removesuffix("\r")) for feed, lines in texts.items()
                                  for i, line in enumerate(lines, 1)], "file string, line_no long, line string")
    errors = [sorted(map(str, validate_all(x).select("source", "line_no", "error").collect())) for x in (read, same)]
    assert errors[0] == errors[1]
    report = profile_csv_files(spark, *files.values(), os.path.join(scratch, "a")).collect()
    assert report == profiling_report_job(spark, same, os.path.join(scratch, "b")).collect()


def test_cohort_analysis_writes_every_section(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    manifest = {r["section"]: (r["rows"], r["path"]) for r in jobs.cohort_analysis(spark, folder, scratch).collect()}
    assert {"patient_features", "quality_report", "describe_features", "age_histogram", "deaths_by_month",
            "deceased_top_diagnoses", "mortality_box_stats", "visits_by_mortality"} <= set(manifest)
    assert manifest["deaths_by_month"][0] == 12
    assert manifest["quality_report"][0] == 5
    stored = spark.read.parquet(manifest["patient_features"][1])
    direct = patients.patient_features(spark, folder)
    assert stored.count() == direct.count() == manifest["patient_features"][0]
    assert stored.exceptAll(direct).count() == 0


def test_data_audit_includes_catalog_links_and_labs(spark, data_dir, scratch):
    manifest = {r["section"]: r["rows"] for r in
                jobs.data_audit(spark, os.path.join(data_dir, "odd"), scratch).collect()}
    assert manifest["table_catalog"] == 7
    assert manifest["key_linkage"] == 7
    assert manifest["top_missing_columns"] <= 20
    assert manifest["potassium_outliers"] in (0, 1)
    assert manifest["top_lab_labels"] <= 5


@pytest.mark.parametrize("job", ["lab_profile", "data_audit"])
def test_jobs_store_quantiles_with_fixed_cut_points(spark, data_dir, scratch, monkeypatch, job):
    """No stored section may depend on a sketch that is computed again while it is written."""
    plans, store = [], jobs._store

    def spy(spark, df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(spark, df, path)

    monkeypatch.setattr(jobs, "_store", spy)
    getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.001"), scratch)
    assert plans and not any("percentile_approx" in plan for plan in plans)
