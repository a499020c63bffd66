import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyward.plans import ingest
from tallyward.plans.report import report_metrics_frame
from tallyward.sources.feeds import DIAGNOSES, LOOKUP, PATIENTS

# Synthetic landing lines, one per rule outcome; made up for the test.
EDGE = [
    ("hosp/patients/a.csv", "1, f , 40 ,2100,g,", None),
    ("hosp/patients/a.csv", "2,M,120,2100,g,not-a-date,extra", None),
    ("hosp/patients/a.csv", "3,M,0,2100,g, ", None),
    ("hosp/patients/a.csv", "4,M,40,2100,g", "Expected 6 columns, got 5"),
    ("hosp/patients/a.csv", " 5,M,40,2100,g,", "Invalid subject_id"),
    ("hosp/patients/a.csv", "6,x,999,2100,g,", "Invalid gender: X"),
    ("hosp/patients/a.csv", "7,F,40.0,2100,g,", "invalid literal for int() with base 10: '40.0'"),
    ("hosp/patients/a.csv", "8,F,121,2100,g,", "Invalid age: 121"),
    ("hosp/patients/a.csv", "9,F,-1,2100,g,", "Invalid age: -1"),
    ("hosp/patients/a.csv", "", "Expected 6 columns, got 0"),
    ("hosp/patients/a.csv", "１０,F,４０,2100,g,", None),
    ("hosp/diagnoses_icd/b.csv", "1,10,1, 0389 ,9", None),
    ("hosp/diagnoses_icd/b.csv", "1,10,2, ,10", None),
    ("hosp/diagnoses_icd/b.csv", "1,10,3,A01", "Expected 5 columns, got 4"),
    ("hosp/diagnoses_icd/b.csv", "x,10,4,A01,10", "Invalid subject_id"),
    ("hosp/diagnoses_icd/b.csv", "1,10,5,,10", "Missing icd_code"),
    ("hosp/diagnoses_icd/b.csv", "1,10,6,A01, 9", "Invalid icd_version:  9"),
    ("hosp/d_icd_diagnoses.csv", 'A01,10,"Fever, ""mild"""', None),
    ("hosp/d_icd_diagnoses.csv", "A01,9,Other", None),
    ("hosp/d_icd_diagnoses.csv", "A02,10", "Expected 3 columns, got 2"),
    ("hosp/d_icd_diagnoses.csv", ",10,Title", "Missing icd_code"),
    ("hosp/d_icd_diagnoses.csv", "A03,11,Title", "Invalid icd_version: 11"),
    ("hosp/d_icd_diagnoses.csv", "A04,10,", "Missing long_title"),
]


def _lines(spark, rows):
    """Line table with a header line 1 per file followed by ``rows`` in order."""
    out, counters = [], {}
    for file, line in rows:
        if file not in counters:
            counters[file] = 1
            out.append((file, 1, "header,that,is,skipped"))
        counters[file] += 1
        out.append((file, counters[file], line))
    return spark.createDataFrame(out, "file string, line_no bigint, line string")


def test_every_rule_message(spark):
    lines = _lines(spark, [(f, line) for f, line, _ in EDGE])
    got = {(r.file, r.line_no): r.error for r in ingest.validate_all(lines).collect()}
    assert len(got) == len(EDGE)
    expected = {}
    counters = {}
    for file, _, err in EDGE:
        counters[file] = counters.get(file, 1) + 1
        expected[(file, counters[file])] = err
    assert got == expected


def test_records_of_accepted_lines(spark):
    lines = _lines(spark, [(f, line) for f, line, _ in EDGE])
    pats = ingest.accepted(ingest.validate_feed(lines, PATIENTS), PATIENTS)
    rows = sorted((r.subject_id, r.gender, r.age, r.dod) for r in pats.collect())
    assert rows == [("1", "F", 40, None), ("2", "M", 120, "not-a-date"), ("3", "M", 0, None),
                    ("１０", "F", 40, None)]
    dx = ingest.accepted(ingest.validate_feed(lines, DIAGNOSES), DIAGNOSES)
    assert sorted(r.icd_code for r in dx.collect()) == ["", "0389"]
    lk = ingest.accepted(ingest.validate_feed(lines, LOOKUP), LOOKUP)
    assert sorted((r.icd_code, r.icd_version, r.long_title) for r in lk.collect()) == \
        [("A01", "10", 'Fever, "mild"'), ("A01", "9", "Other")]


def test_header_only_file_has_no_data_lines(spark):
    lines = spark.createDataFrame([("hosp/patients/h.csv", 1, "subject_id,gender")],
                                  "file string, line_no bigint, line string")
    assert ingest.validate_all(lines).count() == 0
    assert report_metrics_frame(lines).first()["total_patients"] == 0


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_every_sample_line_is_accepted_or_rejected_once(spark, data_dir, sample):
    lines = spark.read.parquet(os.path.join(data_dir, sample, "csv_lines.parquet"))
    data = lines.where("line_no > 1").select("file", "line_no")
    checked = ingest.validate_all(lines).select("file", "line_no")
    assert checked.exceptAll(data).count() == data.exceptAll(checked).count() == 0
    for feed in (PATIENTS, DIAGNOSES, LOOKUP):
        validated = ingest.validate_feed(lines, feed)
        assert (ingest.accepted(validated, feed).count() + ingest.rejected(validated, feed).count()
                == data.where(F.col("file").startswith(feed.prefix)).count())


def test_earlier_result_stays_readable_after_a_rerun(spark, scratch):
    lines = _lines(spark, [(f, line) for f, line, _ in EDGE])
    first = ingest.ingest_feed(spark, lines, PATIENTS, scratch)
    ingest.ingest_feed(spark, lines.where("line_no < 3"), PATIENTS, scratch)
    assert first.count() == 4


def test_summary_sums_to_data_lines(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "csv_lines.parquet"))
    summary = ingest.validation_summary_frame(lines)
    per_source = {r[0]: r[1] for r in summary.groupBy("source").agg(F.sum("lines")).collect()}
    data = lines.where("line_no > 1")
    for feed in (PATIENTS, DIAGNOSES, LOOKUP):
        assert per_source[feed.name] == data.where(F.col("file").startswith(feed.prefix)).count()


def test_ingest_job_writes_dead_letters_and_replaces_on_rerun(spark, scratch):
    lines = _lines(spark, [(f, line) for f, line, _ in EDGE])
    for _ in range(2):
        acc = ingest.ingest_feed(spark, lines, PATIENTS, scratch)
        assert acc.count() == 4
        dead = spark.read.text(os.path.join(scratch, "dead_letters", "patients")).collect()
        assert len(dead) == 7
    assert any(r.value == "Error: Invalid age: 121 | Line: 8,F,121,2100,g," for r in dead)
    ingest.ingest_feed(spark, lines, LOOKUP, scratch)
    assert spark.read.text(os.path.join(scratch, "dead_letters", "lookup")).count() == 4


def test_dead_letters_query_writes_one_output_per_feed(spark, data_dir, scratch):
    out = ingest.dead_letters(spark, os.path.join(data_dir, "odd"), scratch)
    total = out.count()
    written = sum(spark.read.text(os.path.join(scratch, "dead_letters", f)).count()
                  for f in ("patients", "diagnoses", "lookup"))
    assert total == written > 0
    assert out.where(~F.col("record").startswith("Error: ")).count() == 0


def test_csv_fields_and_typed_scan(spark, data_dir):
    import csv as pycsv
    folder = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(os.path.join(folder, "csv_lines.parquet"))
    raw = {(r["file"], r["line_no"]): r["line"] for r in
           pq.read_table(os.path.join(folder, "csv_lines.parquet")).to_pylist() if r["line_no"] > 1}
    fields = ingest.csv_fields_frame(lines).collect()
    assert len(fields) == len(raw)
    for r in fields:
        expect = next(pycsv.reader([raw[(r.file, r.line_no)]]), [])
        assert (r.n_fields, list(r.fields)) == (len(expect), expect)
    typed = ingest.typed_patients_frame(lines)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == \
        ["string", "bigint", "bigint", "string", "int", "int", "string", "date"]
    for r in typed.collect():
        f = next(pycsv.reader([raw[(r.file, r.line_no)]]))
        sid = f[0].strip() if f else ""
        expect_sid = int(sid) if sid.lstrip("+-").isascii() and sid.lstrip("+-").isdigit() \
            and sid not in ingest.MISSING_TOKENS else None
        assert r.subject_id == expect_sid


def test_column_rules_route_every_row_once(spark):
    from tallyward.operators.validation import Rule, split_outcomes, validate
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None), (-1, "c")], "n int, s string")
    rules = [Rule(F.col("n").isNotNull(), F.lit("missing n")),
             Rule(F.col("n") >= 0, F.concat(F.lit("negative: "), F.col("n").cast("string"))),
             Rule(F.col("s").isNotNull(), F.lit("missing s"))]
    good, bad = split_outcomes(validate(df, rules))
    assert good.count() + bad.count() == df.count()
    assert sorted(r["error"] for r in bad.collect()) == ["missing n", "missing s", "negative: -1"]


def test_command_line_lists_queries(capsys):
    from tallyward.__main__ import main
    assert main(["--list"]) == 0
    assert "top_diagnoses" in capsys.readouterr().out


def test_single_pass_ingest_equals_per_feed_ingest(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "csv_lines.parquet"))
    together = ingest.ingest_all(spark, lines, scratch)
    for feed in (PATIENTS, DIAGNOSES, LOOKUP):
        alone = ingest.accepted(ingest.validate_feed(lines, feed), feed)
        assert together[feed.name].columns == alone.columns
        assert together[feed.name].exceptAll(alone).count() == 0
        assert alone.exceptAll(together[feed.name]).count() == 0
        dead = spark.read.text(os.path.join(scratch, "dead_letters", feed.name)).count()
        assert dead == ingest.validate_feed(lines, feed).where("error IS NOT NULL").count()


def test_age_messages_quote_fields_as_python_does(spark):
    fields = ["it's", "back\\slash", "tab\there", "line sep", 'say ""x""', "it's \"\"x\"\"", "x" * 250, "\x7f\x00", "é😀", "\U000e0001"]
    lines = _lines(spark, [("hosp/patients/a.csv", f'1,F,"{field}",2100,g,') for field in fields])
    got = {r.line_no: r.error for r in ingest.validate_all(lines).collect()}
    assert got == {i: "invalid literal for int() with base 10: " + repr(field.replace('""', '"'))[:200]
                   for i, field in enumerate(fields, 2)}


def test_redriven_lines_are_recovered_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    first = ingest.dead_letters_frame(spark.read.parquet(f"{folder}/csv_lines.parquet"))
    for _ in range(2):
        rows = ingest.redrive_dead_letters(spark, folder, scratch).collect()
        assert len(rows) == first.count() and all(r.recovered == (r.retry_error is None) for r in rows)
        for feed in (PATIENTS, DIAGNOSES, LOOKUP):
            mine = [r for r in rows if r.source == feed.name]
            stored = spark.read.parquet(f"{scratch}/accepted/{feed.name}")
            assert stored.where("attempt = 2").count() == sum(r.recovered for r in mine)
            assert stored.count() == stored.select("file", "line_no").distinct().count()
            assert spark.read.text(f"{scratch}/dead_letters/{feed.name}", lineSep="\x00").count() <= len(mine)
    lines = _lines(spark, [("hosp/diagnoses_icd/b.csv", "1,10,6,A01, 10"), ("hosp/diagnoses_icd/b.csv", "1,10,6,A01,09"),
                           ("hosp/patients/a.csv", " 5　,M,40,2100,g,"), ("hosp/patients/a.csv", "5,M, x ,2100,g,"),
                           ("hosp/d_icd_diagnoses.csv", "A, 10, "), ("hosp/d_icd_diagnoses.csv", "A,10,T")])
    rejects = ingest.validate_all(lines).where("error IS NOT NULL")
    again = {(r.source, r.line_no): r.error for r in ingest.redriven(rejects).collect()}
    assert again == {("diagnoses", 2): None, ("diagnoses", 3): "Invalid icd_version: 09", ("patients", 2): None,
                     ("patients", 3): "invalid literal for int() with base 10: 'x'", ("lookup", 2): "Missing long_title"}


def test_shares_divide_first_and_empty_tables_keep_their_measures(spark):
    from tallyward.plans import patients

    rows = [(i, "F", 40, None, None, "2150-01-01" if i < 23 else None) for i in range(80)]
    table = spark.createDataFrame(rows, "subject_id long, gender string, anchor_age int, anchor_year int, "
                                        "anchor_year_group string, dod string")
    assert patients.mortality_summary_frame(table).first()["mortality_pct"] == 28.7
    features = table.limit(0).withColumn("total_diagnoses", F.lit(1))
    assert sorted(tuple(r)[:3] for r in patients.describe_features_frame(features).collect()) == [
        ("anchor_age", 0, None), ("total_diagnoses", 0, None)]
