import os

import pandas as pd
from pyspark.sql import functions as F

from tallyward.operators.joins import key_linkage, lookup_default, orphans
from tallyward.operators.profiling import column_stats, null_patterns, table_summary
from tallyward.plans.catalog import table_catalog_frame
from tallyward.sources.tables import discover_tables


def test_discovery_skips_commas_and_reports_unreadable(spark, scratch):
    spark.range(3).write.parquet(os.path.join(scratch, "good.parquet"))
    spark.range(2).coalesce(1).write.parquet(os.path.join(scratch, "a,b.parquet"))
    with open(os.path.join(scratch, "broken.parquet"), "wb") as fh:
        fh.write(b"this is not parquet")
    with open(os.path.join(scratch, "notes.txt"), "w") as fh:
        fh.write("ignored")
    tables, failures = discover_tables(spark, scratch)
    assert sorted(tables) == ["good"]
    assert list(failures) == ["broken"]
    assert tables["good"].count() == 3


def test_catalog_against_pandas(spark):
    pdf = pd.DataFrame({"a": [1, None, 3], "b": ["x", None, "héllo"], "c": [1.5, float("nan"), None]})
    df = spark.createDataFrame([(1, "x", 1.5), (None, None, float("nan")), (3, "héllo", None)],
                               "a bigint, b string, c double")
    row = table_catalog_frame({"t": df}).first()
    missing = int(pdf.isnull().sum().sum())
    assert (row["rows"], row["columns"], row["missing_cells"]) == (3, 3, missing)
    assert row["missing_pct"] == 100 * missing / 9
    assert row["logical_bytes"] == 8 * 2 + len("x") + len("héllo".encode()) + 8
    empty = table_summary(column_stats(spark.createDataFrame([], "a int"), "e")).first()
    assert (empty["rows"], empty["missing_pct"]) == (0, 0.0)


def test_null_patterns_sum_to_rows(spark):
    df = spark.createDataFrame([(1, None), (None, "a"), (1, None), (2, "")], "x int, y string")
    got = {(r["x_null"], r["y_null"]): r["rows"] for r in null_patterns(df).collect()}
    assert got == {(False, True): 2, (True, False): 1, (False, False): 1}


def test_lookup_never_adds_rows_and_null_keys_match_in_membership(spark):
    facts = spark.createDataFrame([("a", "9"), ("a", "9"), ("b", "10"), (None, "9")], "c string, v string")
    dim = spark.createDataFrame([("a", "9", "T1"), ("a", "9", "T2"), ("b", "9", "X")],
                                "c string, v string, title string")
    out = lookup_default(facts, dim, ["c", "v"], "title", "Unknown")
    assert out.count() == 4
    titles = {r["title"] for r in out.where(F.col("c") == "a").collect()}
    assert len(titles) == 1
    assert out.where(F.col("c") == "b").first()["title"] == "Unknown"
    parents = spark.createDataFrame([(None,), ("a",)], "c string")
    assert orphans(facts, parents, ["c"]).count() == 1


def test_key_linkage_counts(spark):
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    child = spark.createDataFrame([(1,), (1,), (3,), (None,), (2,)], "k int")
    r = key_linkage(parent, child, ["k"]).first()
    assert (r["child_rows"], r["null_key_rows"], r["matched_rows"], r["orphan_rows"], r["parent_keys"]) == \
        (5, 1, 3, 1, 2)


def test_scan_csv_types_and_missing_tokens(spark, scratch):
    from tallyward.sources.typed_csv import scan_csv
    path = os.path.join(scratch, "drg.csv")
    # Made-up rows for the test, with quoted commas, leading zeros and missing tokens.
    with open(path, "w") as fh:
        fh.write('subject_id,drg_code,description,drg_severity\n')
        fh.write('1,054,"Sepsis, severe",3\n')
        fh.write('2,NA,"He said ""ok""",N/A\n')
        fh.write('x,007,None,abc\n')
    df = scan_csv(spark, path, "subject_id bigint, drg_code string, description string, "
                               "drg_severity int, extra string")
    rows = sorted(map(tuple, df.collect()), key=str)
    assert rows == sorted([(1, "054", "Sepsis, severe", 3, None), (2, None, 'He said "ok"', None, None),
                           (None, "007", None, None, None)], key=str)


def test_key_linkage_skips_links_with_missing_tables(spark):
    from tallyward.plans.catalog import key_linkage_frame
    patients = spark.createDataFrame([(1,)], "subject_id bigint")
    admissions = spark.createDataFrame([(10, 1), (11, 2)], "hadm_id bigint, subject_id bigint")
    rows = key_linkage_frame({"patients": patients, "admissions": admissions}).collect()
    assert [(r["parent"], r["child"], r["matched_rows"], r["orphan_rows"]) for r in rows] == \
        [("patients", "admissions", 1, 1)]
