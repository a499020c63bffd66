"""Patient-level queries: cohort filters, per-patient features and their statistics.

Valid patient rows (for the report-style figures) have a gender that is ``M`` or ``F``
after stripping surrounding white space and upper-casing, and an age between 0 and 120.
Per-patient features count diagnosis rows and distinct admissions from the diagnosis table;
a patient without diagnosis rows keeps NULL features, not zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.text import normalize_text, percentage, round1, rounded_ratio
from tallyward.operators.aggregates import describe, describe_by, month_counts, to_long
from tallyward.operators.distributions import (
    box_stats, correlation_groups, density, histogram, scatter_points,
)
from tallyward.operators.joins import attach_features, cohort_rows
from tallyward.plans.sqltext import VALID_PATIENT_SQL, round1_sql, strip_sql
from tallyward.sources.tables import read_table

PATIENT_COLUMNS = ["subject_id", "gender", "anchor_age", "anchor_year", "anchor_year_group", "dod"]
GENDER_LABELS = {"F": "Female", "M": "Male"}
"""Report labels of the normalized gender codes."""


def normalized_gender():
    return normalize_text(F.col("gender"), upper=True)


def valid_patients(patients: DataFrame) -> DataFrame:
    """Rows passing the job's checks, with ``gender`` normalized."""
    age = F.col("anchor_age")
    ok = normalized_gender().isin("M", "F") & age.isNotNull() & (age >= 0) & (age <= 120)
    return patients.where(ok).withColumn("gender", normalized_gender())


def deceased_patients_frame(patients: DataFrame) -> DataFrame:
    return patients.where(F.col("dod").isNotNull())


def deceased_diagnoses_frame(patients: DataFrame, dx: DataFrame) -> DataFrame:
    """Diagnosis rows of patients with a recorded death, as a semi join (no multiplication)."""
    return cohort_rows(dx, deceased_patients_frame(patients), "subject_id")


def visit_counts(dx: DataFrame) -> DataFrame:
    """Per patient with diagnosis rows: ``diagnoses`` (rows) and ``visits`` (distinct stays)."""
    return (dx.where(F.col("subject_id").isNotNull()).groupBy("subject_id")
            .agg(F.count(F.lit(1)).alias("diagnoses"), F.count_distinct("hadm_id").alias("visits")))


def patient_features_frame(patients: DataFrame, dx: DataFrame) -> DataFrame:
    """Every patient row plus ``total_diagnoses``, ``total_visits`` and ``is_deceased``.

    Diagnoses are aggregated to one row per patient before the join, so the join moves
    one row per patient on each side.
    """
    feats = visit_counts(dx).select("subject_id", F.col("diagnoses").alias("total_diagnoses"),
                                    F.col("visits").alias("total_visits"))
    return attach_features(patients, feats, "subject_id").select(
        *PATIENT_COLUMNS, "total_diagnoses", "total_visits",
        F.col("dod").isNotNull().alias("is_deceased"))


def mortality_summary_frame(patients: DataFrame) -> DataFrame:
    """Alive and deceased valid rows and the mortality percentage (one decimal)."""
    stats = valid_patients(patients).agg(
        F.count_if(F.col("dod").isNull()).alias("alive"),
        F.count_if(F.col("dod").isNotNull()).alias("deceased"))
    total = F.col("alive") + F.col("deceased")
    return stats.withColumn("mortality_pct", round1(percentage(F.col("deceased"), total)))


def gender_distribution_frame(patients: DataFrame) -> DataFrame:
    label = F.when(F.col("gender") == "F", F.lit(GENDER_LABELS["F"])).otherwise(F.lit(GENDER_LABELS["M"]))
    return (valid_patients(patients).groupBy("gender").agg(F.count(F.lit(1)).alias("patients"))
            .select("gender", label.alias("label"), "patients"))


def age_summary_frame(patients: DataFrame) -> DataFrame:
    age = F.col("anchor_age")
    return valid_patients(patients).agg(
        F.count(F.lit(1)).alias("n"), F.min(age).alias("min_age"), F.max(age).alias("max_age"),
        rounded_ratio(F.sum(age), F.count(age)).alias("avg_age"))


def deaths_by_month_frame(patients: DataFrame) -> DataFrame:
    return month_counts(patients, "dod", "deaths")


def patient_preview_frame(patients: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``subject_id`` order with their rank."""
    order = [F.col("subject_id").asc_nulls_first()]
    top = patients.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *PATIENT_COLUMNS)


def visits_per_patient_frame(dx: DataFrame) -> DataFrame:
    return visit_counts(dx).select("subject_id", "visits", "diagnoses")


def describe_features_frame(features: DataFrame) -> DataFrame:
    """Statistics of ``anchor_age`` and ``total_diagnoses`` over feature rows."""
    return describe(features, ["anchor_age", "total_diagnoses"])


def visits_by_mortality_frame(features: DataFrame) -> DataFrame:
    return describe_by(features, "is_deceased", "total_visits")


def age_histogram_frame(patients: DataFrame, bins: int = 15) -> DataFrame:
    return histogram(patients, "anchor_age", bins)


def age_density_frame(patients: DataFrame, points: int = 200) -> DataFrame:
    return density(patients, "anchor_age", points)


def age_diagnoses_points_frame(features: DataFrame) -> DataFrame:
    return scatter_points(features, "anchor_age", "total_diagnoses", "is_deceased").select(
        "anchor_age", "total_diagnoses", "is_deceased", "n")


def mortality_box_stats_frame(features: DataFrame) -> DataFrame:
    """Box statistics of diagnosis and visit counts per mortality group."""
    long = to_long(features, ["is_deceased"], ["total_diagnoses", "total_visits"])
    return box_stats(long, ["measure", "is_deceased"], "value")


def age_diagnoses_correlation_frame(features: DataFrame) -> DataFrame:
    d = F.col("is_deceased")
    return correlation_groups(features, "anchor_age", "total_diagnoses",
                              {"all": F.lit(True), "deceased": d, "alive": ~d})


# ---------------------------------------------------------------------------------------
# Queries over a folder of tables.


def _p(spark, folder):
    return read_table(spark, folder, "patients")


def _dx(spark, folder):
    return read_table(spark, folder, "diagnoses_icd")


def _features(spark, folder):
    return patient_features_frame(_p(spark, folder), _dx(spark, folder))


def patient_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder)


def deceased_patients(spark: SparkSession, folder: str) -> DataFrame:
    return deceased_patients_frame(_p(spark, folder))


def deceased_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return deceased_diagnoses_frame(_p(spark, folder), _dx(spark, folder))


def visits_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return visits_per_patient_frame(_dx(spark, folder))


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    return describe_features_frame(_features(spark, folder))


def visits_by_mortality(spark: SparkSession, folder: str) -> DataFrame:
    return visits_by_mortality_frame(_features(spark, folder))


def deaths_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return deaths_by_month_frame(_p(spark, folder))


def mortality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return mortality_summary_frame(_p(spark, folder))


def gender_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return gender_distribution_frame(_p(spark, folder))


def age_summary(spark: SparkSession, folder: str) -> DataFrame:
    return age_summary_frame(_p(spark, folder))


def patient_preview(spark: SparkSession, folder: str) -> DataFrame:
    return patient_preview_frame(_p(spark, folder))


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return age_histogram_frame(_p(spark, folder))


def age_density(spark: SparkSession, folder: str) -> DataFrame:
    return age_density_frame(_p(spark, folder))


def age_diagnoses_points(spark: SparkSession, folder: str) -> DataFrame:
    return age_diagnoses_points_frame(_features(spark, folder))


def mortality_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return mortality_box_stats_frame(_features(spark, folder))


def age_diagnoses_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return age_diagnoses_correlation_frame(_features(spark, folder))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered under their own names.

PATIENT_FEATURES_SQL = """
WITH f AS (SELECT subject_id, count(*) AS total_diagnoses, count(DISTINCT hadm_id) AS total_visits
           FROM diagnoses_icd WHERE subject_id IS NOT NULL GROUP BY subject_id)
SELECT p.subject_id, p.gender, p.anchor_age, p.anchor_year, p.anchor_year_group, p.dod,
       f.total_diagnoses, f.total_visits, p.dod IS NOT NULL AS is_deceased
FROM patients p LEFT JOIN f ON p.subject_id = f.subject_id
"""

DECEASED_PATIENTS_SQL = "SELECT * FROM patients WHERE dod IS NOT NULL"

DECEASED_DIAGNOSES_SQL = """
SELECT * FROM diagnoses_icd d
WHERE EXISTS (SELECT 1 FROM patients p WHERE p.dod IS NOT NULL AND p.subject_id IS NOT DISTINCT FROM d.subject_id)
"""

VISITS_PER_PATIENT_SQL = """
SELECT subject_id, count(DISTINCT hadm_id) AS visits, count(*) AS diagnoses
FROM diagnoses_icd WHERE subject_id IS NOT NULL GROUP BY subject_id
"""



def _stats_sql(v: str) -> str:
    return (f"count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max")


DESCRIBE_FEATURES_SQL = f"""
WITH f AS ({PATIENT_FEATURES_SQL}),
long AS (SELECT 'anchor_age' AS measure, CAST(anchor_age AS DOUBLE) AS v FROM f
         UNION ALL SELECT 'total_diagnoses', CAST(total_diagnoses AS DOUBLE) FROM f)
SELECT measure, {_stats_sql('v')} FROM long GROUP BY measure
"""

VISITS_BY_MORTALITY_SQL = f"""
WITH f AS ({PATIENT_FEATURES_SQL})
SELECT is_deceased, {_stats_sql('CAST(total_visits AS DOUBLE)')}
FROM f GROUP BY is_deceased
"""

DEATHS_BY_MONTH_SQL = """
WITH m(month, month_name) AS (VALUES (1, 'Jan'), (2, 'Feb'), (3, 'Mar'), (4, 'Apr'), (5, 'May'), (6, 'Jun'),
                                     (7, 'Jul'), (8, 'Aug'), (9, 'Sep'), (10, 'Oct'), (11, 'Nov'), (12, 'Dec')),
c AS (SELECT month(dod) AS month, count(*) AS deaths FROM patients WHERE dod IS NOT NULL GROUP BY 1)
SELECT CAST(m.month AS INTEGER) AS month, m.month_name, coalesce(c.deaths, 0) AS deaths
FROM m LEFT JOIN c ON m.month = c.month
"""

MORTALITY_SUMMARY_SQL = f"""
WITH v AS (SELECT * FROM patients WHERE {VALID_PATIENT_SQL})
SELECT count(*) FILTER (WHERE dod IS NULL) AS alive, count(*) FILTER (WHERE dod IS NOT NULL) AS deceased,
       coalesce({round1_sql('CAST(count(*) FILTER (WHERE dod IS NOT NULL) AS DOUBLE) / nullif(count(*), 0) * 100')}, 0.0)
         AS mortality_pct
FROM v
"""

GENDER_DISTRIBUTION_SQL = f"""
SELECT upper({strip_sql('gender')}) AS gender,
       CASE WHEN upper({strip_sql('gender')}) = 'F' THEN 'Female' ELSE 'Male' END AS label,
       count(*) AS patients
FROM patients WHERE {VALID_PATIENT_SQL} GROUP BY 1, 2
"""

AGE_SUMMARY_SQL = f"""
SELECT count(*) AS n, min(anchor_age) AS min_age, max(anchor_age) AS max_age,
       coalesce({round1_sql('CAST(sum(anchor_age) AS DOUBLE) / nullif(count(*), 0)')}, 0.0) AS avg_age
FROM patients WHERE {VALID_PATIENT_SQL}
"""

PATIENT_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY subject_id NULLS FIRST) AS INTEGER) AS rank, *
FROM patients ORDER BY subject_id NULLS FIRST LIMIT 5
"""

AGE_DIAGNOSES_POINTS_SQL = f"""
SELECT anchor_age, total_diagnoses, is_deceased, count(*) AS n FROM ({PATIENT_FEATURES_SQL}) f
WHERE anchor_age IS NOT NULL AND total_diagnoses IS NOT NULL GROUP BY 1, 2, 3
"""

AGE_DIAGNOSES_CORRELATION_SQL = f"""
WITH f AS (SELECT * FROM ({PATIENT_FEATURES_SQL}) x WHERE anchor_age IS NOT NULL AND total_diagnoses IS NOT NULL),
g(group_name, pick) AS (VALUES ('all', 0), ('deceased', 1), ('alive', 2))
SELECT g.group_name, count(f.anchor_age) AS n,
       CASE WHEN count(f.anchor_age) >= 2 AND var_samp(f.anchor_age) > 0 AND var_samp(f.total_diagnoses) > 0
            THEN corr(CAST(f.anchor_age AS DOUBLE), CAST(f.total_diagnoses AS DOUBLE)) END AS pearson
FROM g LEFT JOIN f ON g.pick = 0 OR (g.pick = 1 AND f.is_deceased) OR (g.pick = 2 AND NOT f.is_deceased)
GROUP BY g.group_name
"""

MORTALITY_BOX_STATS_SQL = f"""
WITH f AS ({PATIENT_FEATURES_SQL}),
long AS (SELECT 'total_diagnoses' AS measure, is_deceased, CAST(total_diagnoses AS DOUBLE) AS v FROM f
         WHERE total_diagnoses IS NOT NULL
         UNION ALL SELECT 'total_visits', is_deceased, CAST(total_visits AS DOUBLE) FROM f WHERE total_visits IS NOT NULL),
q AS (SELECT measure, is_deceased, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long GROUP BY 1, 2),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT b.measure, b.is_deceased, b.n, b.q1, b.median, b.q3,
       min(l.v) FILTER (WHERE l.v >= b.lf) AS lower_whisker, max(l.v) FILTER (WHERE l.v <= b.uf) AS upper_whisker,
       count(*) FILTER (WHERE l.v < b.lf OR l.v > b.uf) AS outliers
FROM b JOIN long l ON l.measure = b.measure AND l.is_deceased = b.is_deceased
GROUP BY b.measure, b.is_deceased, b.n, b.q1, b.median, b.q3
"""

AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(anchor_age AS DOUBLE) AS v FROM patients WHERE anchor_age IS NOT NULL),
b0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 15 AS bin_start, lo + i * (hi - lo) / 15 AS bin_end
         FROM b, range(1, 16) t(i))
SELECT bin, bin_start, bin_end,
       (SELECT count(*) FROM v WHERE v.v >= bins.bin_start AND (v.v < bins.bin_end OR (bins.bin = 15 AND v.v <= bins.bin_end))) AS n
FROM bins
"""

AGE_DENSITY_SQL = """
WITH v AS (SELECT CAST(anchor_age AS DOUBLE) AS v FROM patients WHERE anchor_age IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd FROM v),
h AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(j AS INTEGER) AS point, lo + (j - 1) * (hi - lo) / 199 AS x, n, h FROM h, range(1, 201) t(j))
SELECT point, x, sum(exp(-(((x - v.v) / h) * ((x - v.v) / h)) / 2) / sqrt(2 * pi())) / (n * h) AS density
FROM g, v GROUP BY point, x, n, h
"""
