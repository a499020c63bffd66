"""CSV files read in small parts, against Python's csv module, and the audit of a folder of them."""

import csv
import os
import random

import pytest

from tallyward.plans.csv_audit import audit_csv_folder
from tallyward.plans.report import profile_csv_folder
from tallyward.sources.csv_records import csv_records, file_lines, numbered_lines


@pytest.fixture()
def small_parts(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def write_csv(path, rows, end="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=end).writerows(rows)


def test_records_in_split_files(spark, scratch, small_parts):
    rng = random.Random(2)
    cells = ["", "a", "x,y", 'say "hi"', "one\ntwo", "\n\n", 'a"\n"b', "é\r\nz", "054"]  # made up to tear records
    files = {f"{scratch}/t/a {end!r}+%.csv": [[rng.choice(cells) for _ in range(4)] for _ in range(400)]
             for end in ("\n", "\r\n")}
    for path, rows in files.items():
        write_csv(path, rows, "\r\n" if "\\r" in path else "\n")
    with open(f"{scratch}/t/open.csv", "w") as file:
        file.write('a,b\n1,"2\n')
    lines = file_lines(spark, f"{scratch}/t")
    records, torn = csv_records(lines)
    found = {}
    for r in records.collect():
        found.setdefault(r.path.removeprefix("file://").removeprefix("file:"), {})[r.record] = r.fields
    assert {path: [rows[i] for i in sorted(rows)] for path, rows in found.items()} == files
    assert all(sorted(rows) == list(range(1, 401)) for rows in found.values())
    assert [os.path.basename(path) for path in torn] == ["open.csv"]
    numbers = {(r.path.rsplit("/", 1)[1], r.line_no): r.line for r in numbered_lines(lines).collect()}
    for path in files:
        with open(path, newline="", encoding="utf-8") as file:
            for i, line in enumerate(file.read().removesuffix("\n").split("\n"), 1):
                assert numbers.pop((os.path.basename(path), i)) == line
    assert numbers == {("open.csv", 1): "a,b", ("open.csv", 2): '1,"2'}


def test_folder_audit(spark, scratch, small_parts):
    note = "first line\nsecond, line"
    write_csv(f"{scratch}/codes.csv", [["code", "n", "x", "note", "gone"], *[["054", "-7", "1e5", note, "NA"]] * 200,
                                       ["12", "0", ".5", " ", ""], ["1", "NaN", "null", "", "None"]])
    write_csv(f"{scratch}/parted.csv/part-0.csv", [["k", "v"], ["1", " 2"]])
    write_csv(f"{scratch}/parted.csv/part-1.csv", [["k", "v"], ["2", "3"]])
    write_csv(f"{scratch}/empty.csv", [["only"]])
    write_csv(f"{scratch}/left,out.csv", [["a"], ["1"]])
    with open(f"{scratch}/torn.csv", "w") as file:
        file.write('a\n"b')
    os.makedirs(f"{scratch}/broken.csv")
    with open(f"{scratch}/broken.csv/x.csv.gz", "wb") as file:
        file.write(b"not compressed")
    audit = audit_csv_folder(spark, scratch)
    found = {(r.table_name, r.position): tuple(r)[2:] for r in audit.columns.collect()}
    assert found == {
        ("codes", 1): ("code", "text", 202, 0, 0.0), ("codes", 2): ("n", "integer", 202, 1, 1 / 202 * 100),
        ("codes", 3): ("x", "number", 202, 1, 1 / 202 * 100), ("codes", 4): ("note", "text", 202, 1, 1 / 202 * 100),
        ("codes", 5): ("gone", "text", 202, 202, 100.0), ("parted", 1): ("k", "integer", 2, 0, 0.0),
        ("parted", 2): ("v", "text", 2, 0, 0.0), ("empty", 1): ("only", "text", 0, 0, 0.0)}
    assert [r.table_name for r in audit.tables().collect()] == ["codes", "parted", "empty"]
    assert [r.column_name for r in audit.top_missing().collect()] == ["gone", "n", "x", "note"]
    assert "torn" in audit.failures


def test_feeds_found_in_a_folder(spark, scratch, small_parts):
    feeds = f"{scratch}/in"
    # Made-up feed lines: a header of any kind, blank and repeated lines, one with a carriage return, an ignored file.
    texts = {"hosp/patients/a.csv": "x\n1,F,40,2100,g,\n\n1,F,it's,2100,g,\r\n1,F,40,2100,g,\n",
             "hosp/d_icd_diagnoses.csv": "h\nA,10,T\n", "hosp/other.csv": "h\n1\n"}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{feeds}/{name}"), exist_ok=True)
        with open(f"{feeds}/{name}", "w", newline="") as file:
            file.write(text)
    for _ in range(2):
        rows = sorted(map(tuple, profile_csv_folder(spark, feeds, f"{scratch}/out").collect()))
        assert rows == [
            ("lookup", "hosp/d_icd_diagnoses.csv", 2, "A,10,T", None),
            ("patients", "hosp/patients/a.csv", 2, "1,F,40,2100,g,", None),
            ("patients", "hosp/patients/a.csv", 3, "", "Expected 6 columns, got 0"),
            ("patients", "hosp/patients/a.csv", 4, "1,F,it's,2100,g,\r", 'invalid literal for int() with base 10: "it\'s"'),
            ("patients", "hosp/patients/a.csv", 5, "1,F,40,2100,g,", None)]
        report = [r.value for r in spark.read.text(f"{scratch}/out/report").collect()]
        assert any("Total patients" in line and line.endswith(": 2") for line in report)
        assert spark.read.text(f"{scratch}/out/dead_letters/patients").count() == 2
        assert spark.read.text(f"{scratch}/out/dead_letters/diagnoses").count() == 0


def test_lines_stay_where_they_are_read(spark, scratch):
    """Numbering records needs a row per part of a file, never a shuffle of the lines."""
    write_csv(os.path.join(scratch, "t.csv"), [["a", "b"], ["1", "x,y"], ["2", ""]])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records, torn = csv_records(file_lines(spark, os.path.join(scratch, "t.csv")))
        plan = records._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and torn == []
        assert sorted((r.record, r.fields) for r in records.collect()) == [(1, ["a", "b"]), (2, ["1", "x,y"]), (3, ["2", ""])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
