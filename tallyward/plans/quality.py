"""Data-quality checks of the raw extract: domain and range violations, orphans, duplicates.

Nothing is removed from the data; each check returns the offending rows or their count.
Comparisons are exact: no trimming or case folding, NULL gender is a violation, NULL age is
not, and membership tests match missing to missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.text import ascii_digits, decimal_translation, normalize_text
from tallyward.operators.aggregates import duplicate_count
from tallyward.operators.joins import combine_rows, orphans
from tallyward.operators.profiling import null_patterns
from tallyward.operators.validation import domain_violations, range_violations
from tallyward.plans.ingest import accepted, duck_validated_sql, validate_feed
from tallyward.plans.sqltext import strip_sql as duck_strip
from tallyward.sources.feeds import PATIENTS
from tallyward.sources.tables import HOSPITAL_TABLES, read_table

ALLOWED_GENDERS = ["M", "F"]
AGE_RANGE = (0, 120)
"""Inclusive bounds of a plausible age."""


def gender_violations_frame(patients: DataFrame) -> DataFrame:
    return domain_violations(patients, "gender", ALLOWED_GENDERS)


def age_violations_frame(patients: DataFrame) -> DataFrame:
    return range_violations(patients, "anchor_age", *AGE_RANGE)


def orphan_diagnoses_frame(patients: DataFrame, dx: DataFrame) -> DataFrame:
    return orphans(dx, patients, ["subject_id"])


def patients_without_diagnoses_frame(patients: DataFrame, dx: DataFrame) -> DataFrame:
    return orphans(patients.select("subject_id").distinct(), dx, ["subject_id"])


def quality_report_frame(patients: DataFrame, dx: DataFrame) -> DataFrame:
    """Five counts: bad gender, bad age, orphan diagnoses, duplicate patients and diagnoses.

    The two domain checks share one aggregate over the patients; each count uses the
    same condition as the matching row-level check.
    """
    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    gender, age = F.col("gender"), F.col("anchor_age")
    domain = patients.agg(
        F.count_if(gender.isNull() | ~gender.isin(*ALLOWED_GENDERS)).alias("invalid_gender"),
        F.count_if((age < AGE_RANGE[0]) | (age > AGE_RANGE[1])).alias("invalid_age"))
    one = combine_rows(
        domain,
        n(orphan_diagnoses_frame(patients, dx), "orphan_diagnoses"),
        duplicate_count(patients).select(F.col("duplicates").alias("duplicate_patients")),
        duplicate_count(dx).select(F.col("duplicates").alias("duplicate_diagnoses")),
    )
    checks = ["invalid_gender", "invalid_age", "orphan_diagnoses",
              "duplicate_patients", "duplicate_diagnoses"]
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("n")) for c in checks])))


def duplicate_rows_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and duplicates of every table, whole rows compared."""
    parts = [duplicate_count(df).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                                        "duplicates")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_lab_items_frame(labs: DataFrame, items: DataFrame) -> DataFrame:
    """Test ids used by results but absent from the dictionary, with rows and patients.

    Results are reduced to one row per test id before the anti join.
    """
    per_item = labs.groupBy("itemid").agg(F.count(F.lit(1)).alias("results"),
                                          F.count_distinct("subject_id").alias("patients"))
    return orphans(per_item, items, ["itemid"])


def null_patterns_frame(patients: DataFrame) -> DataFrame:
    return null_patterns(patients)


# ---------------------------------------------------------------------------------------
# Queries over a folder of tables.


def gender_violations(spark: SparkSession, folder: str) -> DataFrame:
    return gender_violations_frame(read_table(spark, folder, "patients"))


def age_violations(spark: SparkSession, folder: str) -> DataFrame:
    return age_violations_frame(read_table(spark, folder, "patients"))


def orphan_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_diagnoses_frame(read_table(spark, folder, "patients"),
                                  read_table(spark, folder, "diagnoses_icd"))


def patients_without_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return patients_without_diagnoses_frame(read_table(spark, folder, "patients"),
                                            read_table(spark, folder, "diagnoses_icd"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality_report_frame(read_table(spark, folder, "patients"),
                                read_table(spark, folder, "diagnoses_icd"))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows_frame({t: read_table(spark, folder, t) for t in HOSPITAL_TABLES})


def orphan_lab_items(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_lab_items_frame(read_table(spark, folder, "labevents"),
                                  read_table(spark, folder, "d_labitems"))


def null_patterns_query(spark: SparkSession, folder: str) -> DataFrame:
    return null_patterns_frame(read_table(spark, folder, "patients"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered under their own names.

GENDER_VIOLATIONS_SQL = "SELECT * FROM patients WHERE gender IS NULL OR gender NOT IN ('M', 'F')"

AGE_VIOLATIONS_SQL = "SELECT * FROM patients WHERE anchor_age < 0 OR anchor_age > 120"

ORPHAN_DIAGNOSES_SQL = """
SELECT * FROM diagnoses_icd d
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id IS NOT DISTINCT FROM d.subject_id)
"""

PATIENTS_WITHOUT_DIAGNOSES_SQL = """
SELECT DISTINCT subject_id FROM patients p
WHERE NOT EXISTS (SELECT 1 FROM diagnoses_icd d WHERE d.subject_id IS NOT DISTINCT FROM p.subject_id)
"""

QUALITY_REPORT_SQL = f"""
SELECT 'invalid_gender' AS check_name, (SELECT count(*) FROM ({GENDER_VIOLATIONS_SQL}) x) AS n
UNION ALL SELECT 'invalid_age', (SELECT count(*) FROM ({AGE_VIOLATIONS_SQL}) x)
UNION ALL SELECT 'orphan_diagnoses', (SELECT count(*) FROM ({ORPHAN_DIAGNOSES_SQL}) x)
UNION ALL SELECT 'duplicate_patients', (SELECT count(*) FROM patients) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients) x)
UNION ALL SELECT 'duplicate_diagnoses', (SELECT count(*) FROM diagnoses_icd) - (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnoses_icd) x)
"""

DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) x) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) x) AS duplicates"
    for t in HOSPITAL_TABLES)

ORPHAN_LAB_ITEMS_SQL = """
SELECT itemid, count(*) AS results, count(DISTINCT subject_id) AS patients FROM labevents l
WHERE NOT EXISTS (SELECT 1 FROM d_labitems d WHERE d.itemid IS NOT DISTINCT FROM l.itemid)
GROUP BY itemid
"""

NULL_PATTERNS_SQL = """
SELECT subject_id IS NULL AS subject_id_null, gender IS NULL AS gender_null, anchor_age IS NULL AS anchor_age_null,
       anchor_year IS NULL AS anchor_year_null, anchor_year_group IS NULL AS anchor_year_group_null,
       dod IS NULL AS dod_null, count(*) AS rows
FROM patients GROUP BY ALL
"""


def feed_reconciliation_frame(feed_patients: DataFrame, patients: DataFrame) -> DataFrame:
    """Compare accepted patient feed records with the patients table, patient by patient.

    Both sides are reduced to distinct ``(subject_id, gender, age, dod)`` rows, with the
    table's gender normalized like the feed's, the feed's id read as a number (digits of
    any script) and its death date read when it is a valid ``YYYY-MM-DD``.  A full outer join on all four values, NULL equal to NULL, pairs equal
    rows; per patient the result counts rows on each side and matched rows.  ``status`` is
    ``same`` when every row matched, ``differs`` when both sides hold the patient but some
    rows did not match, else ``feed_only`` or ``table_only``.
    """
    keys = ["subject_id", "gender", "age", "dod"]
    feed = feed_patients.select(
        ascii_digits(F.col("subject_id")).try_cast("long").alias("subject_id"), "gender",
        F.col("age").cast("int").alias("age"),
        F.when(F.col("dod").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_date(F.col("dod"), "yyyy-MM-dd")).alias("dod"),
    ).distinct().withColumn("_in_feed", F.lit(True))
    table = patients.select(
        "subject_id", normalize_text(F.col("gender"), upper=True).alias("gender"),
        F.col("anchor_age").alias("age"), "dod",
    ).distinct().withColumn("_in_table", F.lit(True))
    cond = None
    for k in keys:
        c = feed[k].eqNullSafe(table[k])
        cond = c if cond is None else cond & c
    joined = feed.join(table, cond, "full_outer").select(
        F.coalesce(feed["subject_id"], table["subject_id"]).alias("subject_id"),
        F.coalesce(F.col("_in_feed"), F.lit(False)).alias("_f"),
        F.coalesce(F.col("_in_table"), F.lit(False)).alias("_t"))
    per = joined.groupBy("subject_id").agg(
        F.count_if("_f").alias("feed_rows"), F.count_if("_t").alias("table_rows"),
        F.count_if(F.col("_f") & F.col("_t")).alias("matched_rows"))
    status = (F.when((F.col("feed_rows") == F.col("matched_rows"))
                     & (F.col("table_rows") == F.col("matched_rows")), F.lit("same"))
              .when((F.col("feed_rows") > 0) & (F.col("table_rows") > 0), F.lit("differs"))
              .when(F.col("feed_rows") > 0, F.lit("feed_only"))
              .otherwise(F.lit("table_only")))
    return per.select("subject_id", "feed_rows", "table_rows", "matched_rows", status.alias("status"))


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The patient feed lines of ``folder`` validated and compared with its patients table."""
    lines = read_table(spark, folder, "csv_lines")
    return feed_reconciliation_frame(accepted(validate_feed(lines, PATIENTS), PATIENTS),
                                     read_table(spark, folder, "patients"))


def _duck_feed_reconciliation_sql() -> str:
    src, dst = decimal_translation()
    return duck_validated_sql() + f""",
    f AS (SELECT DISTINCT TRY_CAST(translate(subject_id, '{src}', '{dst}') AS BIGINT) AS subject_id, gender, age,
                 CASE WHEN regexp_matches(dod, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(dod AS DATE) END AS dod
          FROM v WHERE source = 'patients' AND error IS NULL),
    t AS (SELECT DISTINCT subject_id, upper({duck_strip('gender')}) AS gender, anchor_age AS age, dod FROM patients),
    j AS (SELECT coalesce(f.subject_id, t.subject_id) AS subject_id, f.x IS NOT NULL AS in_f, t.x IS NOT NULL AS in_t
          FROM (SELECT *, 1 AS x FROM f) f FULL OUTER JOIN (SELECT *, 1 AS x FROM t) t
            ON f.subject_id IS NOT DISTINCT FROM t.subject_id AND f.gender IS NOT DISTINCT FROM t.gender
           AND f.age IS NOT DISTINCT FROM t.age AND f.dod IS NOT DISTINCT FROM t.dod),
    per AS (SELECT subject_id, count(*) FILTER (WHERE in_f) AS feed_rows, count(*) FILTER (WHERE in_t) AS table_rows,
                   count(*) FILTER (WHERE in_f AND in_t) AS matched_rows FROM j GROUP BY subject_id)
    SELECT subject_id, feed_rows, table_rows, matched_rows,
           CASE WHEN feed_rows = matched_rows AND table_rows = matched_rows THEN 'same'
                WHEN feed_rows > 0 AND table_rows > 0 THEN 'differs'
                WHEN feed_rows > 0 THEN 'feed_only' ELSE 'table_only' END AS status
    FROM per
    """


FEED_RECONCILIATION_SQL = _duck_feed_reconciliation_sql()
