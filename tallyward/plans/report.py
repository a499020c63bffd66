"""The profiling job: validate three feeds, write dead letters, write a six-section report.

Sections: dataset overview, gender distribution, age distribution, the ten most frequent
diagnosis code pairs, diagnoses per patient and mortality.  All figures are computed from
the accepted records of the validated feeds: one aggregate row per feed, combined into
one row, and the report lines are built from that row and the top-ten list with
expressions, so no record passes through the driver.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.text import pad_right, percent, round1, rounded_ratio
from tallyward.operators.joins import combine_rows
from tallyward.plans.diagnoses import titled_top_pairs, top_lines
from tallyward.plans.ingest import accepted, duck_validated_sql, ingest_all, validate_all, validate_feed
from tallyward.plans.sqltext import round1_sql
from tallyward.session import work_dir
from tallyward.sources.csv_records import file_lines, numbered_lines
from tallyward.sources.feeds import DIAGNOSES, FEEDS, LOOKUP, PATIENTS, scan_lines
from tallyward.sources.sinks import write_report
from tallyward.sources.tables import read_table, relative_path

REPORT_TITLE = "        DATA PROFILING REPORT  -  Hospital records"
RULE = "=" * 60
TOP_HEADER = "        Code  |  Version  |  Freq       |  Description"
TOP_RULE = "    " + "-" * 72


def metrics_frame(patients: DataFrame, dx: DataFrame) -> DataFrame:
    """Every figure of the report in one row, from accepted patient and diagnosis records."""
    p = patients.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(F.col("gender") == "F").alias("female"),
        F.count_if(F.col("gender") == "M").alias("male"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
        rounded_ratio(F.sum("age"), F.count("age")).alias("avg_age"),
        F.count_if(F.col("dod").isNull()).alias("alive"),
        F.count_if(F.col("dod").isNotNull()).alias("deceased"),
    ).withColumn("mortality_pct",
                 round1(percent(F.col("deceased"), F.col("alive") + F.col("deceased"))))
    d = dx.agg(
        F.count(F.lit(1)).alias("total_diagnoses"),
        F.count_distinct(F.struct("icd_code", "icd_version")).alias("unique_code_pairs"),
        F.count_distinct("subject_id").alias("_patients"),
    ).withColumn("diagnoses_per_patient",
                 rounded_ratio(F.col("total_diagnoses"), F.col("_patients")))
    return combine_rows(p, d).select(
        "total_patients", "total_diagnoses", "unique_code_pairs", "female", "male", "min_age",
        "max_age", "avg_age", "diagnoses_per_patient", "alive", "deceased", "mortality_pct")


def report_metrics_frame(lines: DataFrame) -> DataFrame:
    return metrics_frame(accepted(validate_feed(lines, PATIENTS), PATIENTS),
                         accepted(validate_feed(lines, DIAGNOSES), DIAGNOSES))


def report_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return report_metrics_frame(read_table(spark, folder, "csv_lines"))


def _num(value: Column, divisor_empty: Column) -> Column:
    """A rounded mean as printed: ``0`` when its divisor was empty, else one decimal."""
    return F.when(divisor_empty, F.lit("0")).otherwise(value.cast("string"))


def _s(c: Column) -> Column:
    return c.cast("string")


def report_lines(metrics: DataFrame, top: DataFrame) -> DataFrame:
    """``line_no, line`` of the report from the metrics row and the ranked top lines."""
    tops = top.agg(F.sort_array(F.collect_list(F.struct("rank", "line"))).alias("_top"))
    row = combine_rows(metrics, tops)
    no_patients = F.col("total_patients") == 0

    def label(text: str) -> Column:
        return F.concat(F.lit("  "), pad_right(F.lit(text), 31), F.lit(": "))

    gender_lines = F.filter(F.array(
        F.when(F.col("female") > 0, F.concat(F.lit("  Female  : "), _s(F.col("female")))),
        F.when(F.col("male") > 0, F.concat(F.lit("  Male    : "), _s(F.col("male")))),
    ), lambda x: x.isNotNull())
    head = F.array(
        F.lit(RULE), F.lit(REPORT_TITLE), F.lit(RULE), F.lit(""), F.lit("1. DATASET OVERVIEW"),
        F.concat(label("Total patients"), _s(F.col("total_patients"))),
        F.concat(label("Total diagnosis records"), _s(F.col("total_diagnoses"))),
        F.concat(label("Unique ICD code/version pairs"), _s(F.col("unique_code_pairs"))),
        F.lit(""), F.lit("2. GENDER DISTRIBUTION"))
    middle = F.array(
        F.lit(""), F.lit("3. AGE DISTRIBUTION"),
        F.concat(F.lit("  Minimum age : "), F.coalesce(_s(F.col("min_age")), F.lit("inf"))),
        F.concat(F.lit("  Maximum age : "), F.coalesce(_s(F.col("max_age")), F.lit("-inf"))),
        F.concat(F.lit("  Average age : "), _num(F.col("avg_age"), no_patients)),
        F.lit(""), F.lit("4. TOP 10 DIAGNOSES"), F.lit(TOP_HEADER), F.lit(TOP_RULE))
    tail = F.array(
        F.lit(""), F.lit("5. DIAGNOSES PER PATIENT"),
        F.concat(F.lit("  Average diagnoses per patient: "),
                 _num(F.col("diagnoses_per_patient"), F.col("total_diagnoses") == 0)),
        F.lit(""), F.lit("6. MORTALITY INSIGHT"),
        F.concat(F.lit("  Alive    : "), _s(F.col("alive"))),
        F.concat(F.lit("  Deceased : "), _s(F.col("deceased"))),
        F.concat(F.lit("  Mortality rate: "), _num(F.col("mortality_pct"), no_patients), F.lit("%")),
        F.lit(""), F.lit(RULE))
    top_text = F.transform(F.coalesce(F.col("_top"), F.array()), lambda x: x["line"])
    everything = F.concat(head, gender_lines, middle, top_text, tail)
    return row.select(F.posexplode(everything).alias("_i", "line")).select(
        (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def profiling_report_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Run the whole job into ``out_dir`` and return the report lines.

    Writes ``validated`` (every data line once, partitioned by feed and outcome, in a new folder per run),
    ``dead_letters/<feed>`` (one text output per feed, empty when none) and ``report``
    (one ordered text file).  Dead letters and report are replaced on rerun.  The few dozen report lines are
    stored once; the text file and the result both come from them.
    """
    feeds = ingest_all(spark, lines, out_dir)
    patients, dx = feeds[PATIENTS.name], feeds[DIAGNOSES.name]
    lookup = feeds[LOOKUP.name].select("icd_code", "icd_version", F.col("long_title").alias("title"))
    top = top_lines(titled_top_pairs(dx.select("icd_code", "icd_version"), lookup, 10))
    out = report_lines(metrics_frame(patients, dx), top).checkpoint(eager=True)
    write_report(out, posixpath.join(out_dir, "report"))
    return out


def profiling_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The profiling job over the feed lines of ``folder``; outputs under ``out_dir``."""
    lines = read_table(spark, folder, "csv_lines")
    return profiling_report_job(spark, lines, out_dir or work_dir(spark, "profiling_report", folder))


def profile_csv_files(spark: SparkSession, patients: str, diagnoses: str, titles: str, out_dir: str) -> DataFrame:
    """The profiling job over the CSV files themselves; each path is a file, a folder or a pattern."""
    lines = scan_lines(spark, {PATIENTS: patients, DIAGNOSES: diagnoses, LOOKUP: titles})
    return profiling_report_job(spark, lines, out_dir)


def profile_csv_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The profiling job over the feed files found in ``folder``; returns every data line and its ``error``.

    Files below :data:`FEEDS`' prefixes are read, others ignored.  ``source, file, line_no, line, error``: ``file`` is the
    path below ``folder``, ``line`` the text as it stands in the file, and ``error`` is null for accepted lines.
    Dead letters and report are written to ``out_dir`` and replaced on rerun.
    """
    lines = None
    for feed in FEEDS:
        try:
            found = file_lines(spark, posixpath.join(folder.rstrip("/"), f"{feed.prefix}*"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        lines = found if lines is None else lines.unionByName(found)
    if lines is None:
        raise FileNotFoundError(f"no feed files in {folder}")
    stored = numbered_lines(lines).select(relative_path(F.col("path"), folder).alias("file"), "line_no", "line") \
        .checkpoint(eager=True)
    profiling_report_job(spark, stored, out_dir)
    return validate_all(stored)


def _duck_report_metrics_body() -> str:
    """DuckDB query over ``v`` (see :func:`duck_validated_sql`) giving the metrics row."""
    r1 = round1_sql
    return f"""
    WITH pt AS (SELECT * FROM v WHERE source = 'patients' AND error IS NULL),
    dx AS (SELECT * FROM v WHERE source = 'diagnoses' AND error IS NULL),
    pa AS (SELECT count(*) AS total_patients, count(*) FILTER (WHERE gender = 'F') AS female,
                  count(*) FILTER (WHERE gender = 'M') AS male, min(age) AS min_age, max(age) AS max_age,
                  coalesce({r1('CAST(sum(age) AS DOUBLE) / nullif(count(age), 0)')}, 0.0) AS avg_age,
                  count(*) FILTER (WHERE dod IS NULL) AS alive, count(*) FILTER (WHERE dod IS NOT NULL) AS deceased
           FROM pt),
    da AS (SELECT count(*) AS total_diagnoses,
                  (SELECT count(*) FROM (SELECT DISTINCT icd_code, icd_version FROM dx) u) AS unique_code_pairs,
                  coalesce({r1('CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT subject_id), 0)')}, 0.0)
                    AS diagnoses_per_patient
           FROM dx)
    SELECT total_patients, total_diagnoses, unique_code_pairs, female, male, min_age, max_age, avg_age,
           diagnoses_per_patient, alive, deceased,
           coalesce({r1('100 * CAST(deceased AS DOUBLE) / nullif(alive + deceased, 0)')}, 0.0) AS mortality_pct
    FROM pa, da
    """


def _duck_report_metrics_sql() -> str:
    return duck_validated_sql() + f", metrics AS ({_duck_report_metrics_body()}) SELECT * FROM metrics"


REPORT_METRICS_SQL = _duck_report_metrics_sql()


def _duck_report_lines_sql() -> str:
    def pad(e: str, w: int, left: bool) -> str:
        fn = "lpad" if left else "rpad"
        return f"{fn}({e}, CAST(greatest({w}, length({e})) AS INTEGER), ' ')"

    def num(value: str, empty: str) -> str:
        return f"CASE WHEN {empty} THEN '0' ELSE CAST({value} AS VARCHAR) END"

    top = duck_validated_sql() + f""",
    dx AS (SELECT icd_code, icd_version FROM v WHERE source = 'diagnoses' AND error IS NULL),
    lk AS (SELECT icd_code, icd_version, max(long_title) AS title FROM v
           WHERE source = 'lookup' AND error IS NULL GROUP BY 1, 2),
    c AS (SELECT icd_code, icd_version, count(*) AS freq FROM dx GROUP BY 1, 2),
    t AS (SELECT *, row_number() OVER (ORDER BY freq DESC, icd_code DESC, icd_version DESC) AS rank
          FROM c ORDER BY rank LIMIT 10),
    tl AS (SELECT t.rank, '    ' || {pad('t.icd_code', 8, True)} || '  |  ICD-' || {pad('t.icd_version', 2, False)}
                  || '  |  ' || {pad('CAST(t.freq AS VARCHAR)', 4, True)} || ' times  |  '
                  || coalesce(lk.title, 'Unknown') AS line
           FROM t LEFT JOIN lk ON t.icd_code = lk.icd_code AND t.icd_version = lk.icd_version),
    m AS ({_duck_report_metrics_body()}),
    head(k, line) AS (
      SELECT 1, '{RULE}' UNION ALL SELECT 2, '{REPORT_TITLE}' UNION ALL SELECT 3, '{RULE}'
      UNION ALL SELECT 4, '' UNION ALL SELECT 5, '1. DATASET OVERVIEW'
      UNION ALL SELECT 6, '  Total patients                 : ' || total_patients FROM m
      UNION ALL SELECT 7, '  Total diagnosis records        : ' || total_diagnoses FROM m
      UNION ALL SELECT 8, '  Unique ICD code/version pairs  : ' || unique_code_pairs FROM m
      UNION ALL SELECT 9, '' UNION ALL SELECT 10, '2. GENDER DISTRIBUTION'
      UNION ALL SELECT 11, '  Female  : ' || female FROM m WHERE female > 0
      UNION ALL SELECT 12, '  Male    : ' || male FROM m WHERE male > 0
      UNION ALL SELECT 13, '' UNION ALL SELECT 14, '3. AGE DISTRIBUTION'
      UNION ALL SELECT 15, '  Minimum age : ' || coalesce(CAST(min_age AS VARCHAR), 'inf') FROM m
      UNION ALL SELECT 16, '  Maximum age : ' || coalesce(CAST(max_age AS VARCHAR), '-inf') FROM m
      UNION ALL SELECT 17, '  Average age : ' || {num('avg_age', 'total_patients = 0')} FROM m
      UNION ALL SELECT 18, '' UNION ALL SELECT 19, '4. TOP 10 DIAGNOSES'
      UNION ALL SELECT 20, '{TOP_HEADER}' UNION ALL SELECT 21, '{TOP_RULE}'
      UNION ALL SELECT 30 + rank, line FROM tl
      UNION ALL SELECT 50, '' UNION ALL SELECT 51, '5. DIAGNOSES PER PATIENT'
      UNION ALL SELECT 52, '  Average diagnoses per patient: '
                           || {num('diagnoses_per_patient', 'total_diagnoses = 0')} FROM m
      UNION ALL SELECT 53, '' UNION ALL SELECT 54, '6. MORTALITY INSIGHT'
      UNION ALL SELECT 55, '  Alive    : ' || alive FROM m
      UNION ALL SELECT 56, '  Deceased : ' || deceased FROM m
      UNION ALL SELECT 57, '  Mortality rate: ' || {num('mortality_pct', 'total_patients = 0')} || '%' FROM m
      UNION ALL SELECT 58, '' UNION ALL SELECT 59, '{RULE}')
    SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS line_no, line FROM head
    """
    return top


PROFILING_REPORT_SQL = _duck_report_lines_sql()
