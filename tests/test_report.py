import os

from tallyward.plans.report import profiling_report_job, report_lines, report_metrics_frame
from tallyward.plans.diagnoses import format_top_line

# Made-up landing lines for the test: three patients, four diagnoses, two titles.
LINES = [
    ("hosp/patients/b-0.csv", 1, "subject_id,gender,anchor_age,anchor_year,anchor_year_group,dod"),
    ("hosp/patients/b-0.csv", 2, "1,F,60,2100,g,"),
    ("hosp/patients/b-0.csv", 3, "2, m ,63,2100,g,2101-05-01"),
    ("hosp/patients/b-0.csv", 4, "3,M,62,2100,g,"),
    ("hosp/patients/b-0.csv", 5, "4,X,62,2100,g,"),
    ("hosp/diagnoses_icd/b-0.csv", 1, "subject_id,hadm_id,seq_num,icd_code,icd_version"),
    ("hosp/diagnoses_icd/b-0.csv", 2, "1,10,1,4019,9"),
    ("hosp/diagnoses_icd/b-0.csv", 3, "1,10,2,4019,9"),
    ("hosp/diagnoses_icd/b-0.csv", 4, "2,11,1,4019,10"),
    ("hosp/diagnoses_icd/b-0.csv", 5, "2,11,2,E785,10"),
    ("hosp/diagnoses_icd/b-0.csv", 6, "2,11,3,E785,11"),
    ("hosp/d_icd_diagnoses.csv", 1, "icd_code,icd_version,long_title"),
    ("hosp/d_icd_diagnoses.csv", 2, '4019,9,"Hypertension, unspecified"'),
    ("hosp/d_icd_diagnoses.csv", 3, "E785,10,Hyperlipidemia"),
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_metrics(spark):
    m = report_metrics_frame(_lines(spark)).first().asDict()
    assert m == {"total_patients": 3, "total_diagnoses": 4, "unique_code_pairs": 3, "female": 1,
                 "male": 2, "min_age": 60, "max_age": 63, "avg_age": round(185 / 3, 1),
                 "diagnoses_per_patient": 2.0, "alive": 2, "deceased": 1,
                 "mortality_pct": round(100 * 1 / 3, 1)}


def test_report_layout_and_outputs(spark, scratch):
    lines = [r["line"] for r in profiling_report_job(spark, _lines(spark), scratch).orderBy("line_no").collect()]
    assert lines[0] == "=" * 60 and lines[-1] == "=" * 60
    assert "  Total patients                 : 3" in lines
    assert "  Unique ICD code/version pairs  : 3" in lines
    assert lines[lines.index("2. GENDER DISTRIBUTION") + 1: lines.index("2. GENDER DISTRIBUTION") + 3] == \
        ["  Female  : 1", "  Male    : 2"]
    assert "  Average age : 61.7" in lines
    top = lines.index("4. TOP 10 DIAGNOSES")
    assert lines[top + 1] == "        Code  |  Version  |  Freq       |  Description"
    assert lines[top + 3] == "        4019  |  ICD-9   |     2 times  |  Hypertension, unspecified"
    assert lines[top + 4] == "        E785  |  ICD-10  |     1 times  |  Hyperlipidemia"
    assert lines[top + 5] == "        4019  |  ICD-10  |     1 times  |  Unknown"
    assert "  Average diagnoses per patient: 2.0" in lines
    assert "  Mortality rate: 33.3%" in lines
    written = spark.read.text(os.path.join(scratch, "report")).collect()
    assert [r.value for r in written] == lines
    files = [f for f in os.listdir(os.path.join(scratch, "report")) if f.startswith("part-")]
    assert len(files) == 1
    assert spark.read.text(os.path.join(scratch, "dead_letters", "patients")).count() == 1
    assert spark.read.text(os.path.join(scratch, "dead_letters", "diagnoses")).count() == 1
    assert spark.read.text(os.path.join(scratch, "dead_letters", "lookup")).count() == 0
    profiling_report_job(spark, _lines(spark), scratch)
    assert spark.read.text(os.path.join(scratch, "report")).count() == len(lines)


def test_empty_feeds_print_python_defaults(spark):
    from tallyward.plans.diagnoses import titled_top_pairs, top_lines
    from tallyward.plans.report import metrics_frame
    empty_p = spark.createDataFrame([], "subject_id string, gender string, age int, dod string")
    empty_d = spark.createDataFrame([], "subject_id string, icd_code string, icd_version string")
    titles = spark.createDataFrame([], "icd_code string, icd_version string, title string")
    top = top_lines(titled_top_pairs(empty_d, titles))
    lines = [r["line"] for r in report_lines(metrics_frame(empty_p, empty_d), top).orderBy("line_no").collect()]
    assert "  Minimum age : inf" in lines and "  Maximum age : -inf" in lines
    assert "  Average age : 0" in lines and "  Mortality rate: 0%" in lines
    assert "  Average diagnoses per patient: 0" in lines
    assert "  Female  : 0" not in lines


def test_top_line_never_truncates(spark):
    from pyspark.sql import functions as F
    row = spark.range(1).select(format_top_line(F.lit("ABCDEFGHIJ"), F.lit("10"), F.lit(12345),
                                                F.lit("T")).alias("l")).first()
    assert row["l"] == "    ABCDEFGHIJ  |  ICD-10  |  12345 times  |  T"


def test_metrics_of_hand_counted_lines(spark):
    # Made-up feed lines; the figures below were counted by hand.
    rows = [("hosp/patients/a.csv", 1, "header"), ("hosp/patients/a.csv", 2, "1,F,40,2100,g,"),
            ("hosp/patients/a.csv", 3, "2,m,61,2100,g,2101-01-01"), ("hosp/patients/a.csv", 4, "3,F,50,2100,g,"),
            ("hosp/patients/a.csv", 5, "4,F,130,2100,g,"), ("hosp/diagnoses_icd/b.csv", 1, "header"),
            ("hosp/diagnoses_icd/b.csv", 2, "1,10,1,A01,10"), ("hosp/diagnoses_icd/b.csv", 3, "1,10,2,A01,9"),
            ("hosp/diagnoses_icd/b.csv", 4, "2,11,1,A01,10"), ("hosp/diagnoses_icd/b.csv", 5, "2,11,2,,10")]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    assert report_metrics_frame(lines).first().asDict() == {
        "total_patients": 3, "total_diagnoses": 3, "unique_code_pairs": 2, "female": 2, "male": 1,
        "min_age": 40, "max_age": 61, "avg_age": 50.3, "diagnoses_per_patient": 1.5, "alive": 2, "deceased": 1,
        "mortality_pct": 33.3}


def test_report_lines_match_reference_sql(spark, data_dir, scratch):
    from oracle import assert_same_rows, duck
    from tallyward.plans.report import PROFILING_REPORT_SQL, profiling_report
    folder = os.path.join(data_dir, "odd")
    assert_same_rows(profiling_report(spark, folder, scratch), duck(folder), PROFILING_REPORT_SQL)
