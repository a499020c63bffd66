"""Death rates that allow for age and gender, death tables fit for publication, and lab tests whose values shifted.

Patients and results are counted into cells first: strata, age bands, distinct values.  Everything else works on cells,
whose number does not grow with the hospital.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.text import strip_ws
from tallyward.plans.patients import valid_patients
from tallyward.plans.sqltext import VALID_DIAGNOSIS_SQL, VALID_PATIENT_SQL, strip_sql
from tallyward.sources.tables import read_table

STRATUM_YEARS = 10
LEAST_PATIENTS = 11
"""Smallest number of patients that a published row may cover."""
COARSER = [(5, True), (20, True), (20, False)]
"""Age band in years and whether the period is kept, round by round."""
SHIFT_LEVEL = 1.36
"""Critical value of the two-sample Kolmogorov-Smirnov test at 5 %."""


def _people(patients: DataFrame) -> DataFrame:
    """One row per valid patient: ``subject_id, gender, anchor_age, anchor_year_group, deceased``."""
    return valid_patients(patients).groupBy("subject_id").agg(
        F.max("gender").alias("gender"), F.max("anchor_age").alias("anchor_age"),
        F.max("anchor_year_group").alias("anchor_year_group"), F.max(F.col("dod").isNotNull()).cast("long").alias("deceased"))


def excess_mortality_frame(patients: DataFrame, dx: DataFrame) -> DataFrame:
    """Deaths among the patients with a diagnosis, against those that their age and gender let expect.

    A stratum is a gender and a ten-year age band.  Patients are counted per diagnosis and stratum before the strata's
    death rates come in.
    """
    people = _people(patients).withColumn("band", F.floor(F.col("anchor_age") / STRATUM_YEARS)).drop("anchor_year_group")
    rates = people.groupBy("gender", "band").agg((F.sum("deceased") / F.count(F.lit(1))).alias("rate"))
    coded = dx.where(VALID_DIAGNOSIS_SQL).select("subject_id", strip_ws(F.col("icd_code")).alias("icd_code"), "icd_version") \
        .distinct()
    cells = coded.join(people, "subject_id").groupBy("icd_code", "icd_version", "gender", "band").agg(
        F.count(F.lit(1)).alias("n"), F.sum("deceased").alias("deaths"))
    return cells.join(rates, ["gender", "band"]).groupBy("icd_code", "icd_version").agg(
        F.sum("n").alias("patients"), F.sum("deaths").alias("deaths"),
        F.sum(F.col("n") * F.col("rate")).alias("expected_deaths")) \
        .withColumn("ratio", F.try_divide(F.col("deaths").cast("double"), F.col("expected_deaths")))


def excess_mortality(spark: SparkSession, folder: str) -> DataFrame:
    return excess_mortality_frame(read_table(spark, folder, "patients"), read_table(spark, folder, "diagnoses_icd"))


def publishable_mortality_frame(patients: DataFrame) -> DataFrame:
    """Deaths per gender, age band and period, each row covering at least :data:`LEAST_PATIENTS` patients.

    Groups that are too small go on to the next, coarser round; what is too small in the last one is withheld.  No patient
    counts in two rows.
    """
    finest = COARSER[0][0]
    left = _people(patients).groupBy("gender", (F.floor(F.col("anchor_age") / finest) * finest).alias("age"), "anchor_year_group") \
        .agg(F.count(F.lit(1)).alias("patients"), F.sum("deceased").alias("deceased")).checkpoint(eager=True)
    published = None
    for turn, (years, by_period) in enumerate(COARSER, 1):
        period = F.col("anchor_year_group") if by_period else F.lit(None).cast("string")
        own = Window.partitionBy("gender", "age_from", "period")
        groups = left.withColumn("age_from", (F.floor(F.col("age") / years) * years).cast("int")).withColumn("period", period) \
            .withColumn("enough", F.sum("patients").over(own) >= LEAST_PATIENTS)
        rows = groups.where("enough").groupBy("gender", "age_from", "period").agg(
            F.sum("patients").alias("patients"), F.sum("deceased").alias("deceased")).select(
                F.lit(turn).alias("round"), "gender", "age_from", (F.col("age_from") + years - 1).alias("age_to"),
                F.col("period").alias("anchor_year_group"), "patients", "deceased")
        published = rows if published is None else published.unionByName(rows)
        left = groups.where("NOT enough").select(left.columns)
    return published


def publishable_mortality(spark: SparkSession, folder: str) -> DataFrame:
    return publishable_mortality_frame(read_table(spark, folder, "patients"))


def lab_drift_frame(patients: DataFrame, labs: DataFrame) -> DataFrame:
    """How far the values of each lab test moved from one real-world period to the next.

    Dates are shifted by patient, and only a patient's anchor year has a known period, so results of that year count.
    ``distance`` is the largest gap between the shares of results at or below any value (Kolmogorov-Smirnov), and
    ``shifted`` says whether chance would rarely make it as large.
    """
    known = patients.where("anchor_year_group IS NOT NULL").groupBy("subject_id").agg(
        F.max("anchor_year").alias("anchor_year"), F.max("anchor_year_group").alias("period"))
    results = labs.where("valuenum IS NOT NULL AND NOT isnan(valuenum)").select(
        "subject_id", "labevent_id", "itemid", "valuenum", F.year("charttime").alias("anchor_year"))
    values = results.join(known, ["subject_id", "anchor_year"]).dropDuplicates(["labevent_id"]) \
        .groupBy("itemid", "period", "valuenum").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    order = Window.partitionBy("itemid").orderBy("period")
    periods = values.groupBy("itemid", "period").agg(F.sum("n").alias("results"))
    pairs = periods.select("itemid", "period", "results", F.lag("period").over(order).alias("previous_period"),
                           F.lag("results").over(order).alias("previous_results")).where("previous_period IS NOT NULL") \
        .checkpoint(eager=True)
    zero = F.lit(0).cast("long")
    now = values.join(pairs.select("itemid", "period"), ["itemid", "period"]).select(
        "itemid", "period", "valuenum", "n", zero.alias("before"))
    then = values.withColumnRenamed("period", "previous_period").join(
        pairs.select("itemid", "period", "previous_period"), ["itemid", "previous_period"]).select(
        "itemid", "period", "valuenum", zero.alias("n"), F.col("n").alias("before"))
    along = Window.partitionBy("itemid", "period").orderBy("valuenum")
    steps = now.unionByName(then).groupBy("itemid", "period", "valuenum").agg(F.sum("n").alias("n"), F.sum("before").alias("before")) \
        .select("itemid", "period", F.sum("n").over(along).alias("n"), F.sum("before").over(along).alias("before"))
    a, b = F.col("results").cast("double"), F.col("previous_results").cast("double")
    return steps.join(pairs, ["itemid", "period"]).groupBy("itemid", "period", "previous_period", "results", "previous_results") \
        .agg(F.max(F.abs(F.col("n") / a - F.col("before") / b)).alias("distance")) \
        .withColumn("shifted", F.col("distance") > SHIFT_LEVEL * F.sqrt((a + b) / (a * b)))


def lab_drift(spark: SparkSession, folder: str) -> DataFrame:
    return lab_drift_frame(read_table(spark, folder, "patients"), read_table(spark, folder, "labevents"))


_PEOPLE_SQL = f"""SELECT subject_id, max(upper({strip_sql('gender')})) AS gender, max(anchor_age) AS age,
                         max(anchor_year_group) AS period, CAST(max(dod) IS NOT NULL AS BIGINT) AS deceased
                  FROM patients WHERE {VALID_PATIENT_SQL} GROUP BY 1"""

EXCESS_MORTALITY_SQL = f"""
WITH p AS ({_PEOPLE_SQL}),
s AS (SELECT gender, age // {STRATUM_YEARS} AS band, avg(deceased) AS rate FROM p GROUP BY 1, 2),
d AS (SELECT DISTINCT subject_id, {strip_sql('icd_code')} AS icd_code, icd_version FROM diagnoses_icd
      WHERE {VALID_DIAGNOSIS_SQL})
SELECT icd_code, icd_version, count(*) AS patients, CAST(sum(deceased) AS BIGINT) AS deaths, sum(rate) AS expected_deaths,
       CASE WHEN sum(rate) > 0 THEN sum(deceased) / sum(rate) END AS ratio
FROM d JOIN p USING (subject_id) JOIN s ON s.gender = p.gender AND s.band = p.age // {STRATUM_YEARS}
GROUP BY 1, 2
"""


def _publishable_sql() -> str:
    """Each round counts the patients that the earlier ones left, one by one."""
    steps, found = [f"left1 AS ({_PEOPLE_SQL})"], []
    for turn, (years, by_period) in enumerate(COARSER, 1):
        period = "period" if by_period else "CAST(NULL AS VARCHAR)"
        steps += [f"g{turn} AS (SELECT *, count(*) OVER (PARTITION BY gender, age // {years}, {period}) AS size FROM left{turn})",
                  f"left{turn + 1} AS (SELECT subject_id, gender, age, period, deceased FROM g{turn} WHERE size < {LEAST_PATIENTS})"]
        found.append(f"SELECT {turn} AS round, gender, age // {years} * {years} AS age_from, "
                     f"age // {years} * {years} + {years - 1} AS age_to, {period} AS anchor_year_group, count(*) AS patients, "
                     f"CAST(sum(deceased) AS BIGINT) AS deceased FROM g{turn} WHERE size >= {LEAST_PATIENTS} GROUP BY ALL")
    return "WITH " + ", ".join(steps) + " " + " UNION ALL ".join(found)


PUBLISHABLE_MORTALITY_SQL = _publishable_sql()

LAB_DRIFT_SQL = f"""
WITH k AS (SELECT DISTINCT subject_id, anchor_year, anchor_year_group AS period FROM patients
           WHERE anchor_year_group IS NOT NULL),
r AS (SELECT DISTINCT labevent_id, itemid, period, valuenum FROM labevents l JOIN k
      ON l.subject_id = k.subject_id AND year(charttime) = anchor_year WHERE valuenum IS NOT NULL AND NOT isnan(valuenum)),
c AS (SELECT itemid, period, count(*) AS results FROM r GROUP BY 1, 2),
p AS (SELECT *, lag(period) OVER w AS previous_period, lag(results) OVER w AS previous_results
      FROM c WINDOW w AS (PARTITION BY itemid ORDER BY period)),
v AS (SELECT DISTINCT p.itemid, p.period, valuenum AS v FROM p JOIN r
      ON r.itemid = p.itemid AND r.period IN (p.period, p.previous_period) WHERE previous_period IS NOT NULL),
g AS (SELECT v.itemid, v.period, v.v, count(*) FILTER (WHERE r.period = v.period AND valuenum <= v.v) AS n,
             count(*) FILTER (WHERE r.period = p.previous_period AND valuenum <= v.v) AS b
      FROM v JOIN p ON p.itemid = v.itemid AND p.period = v.period
      JOIN r ON r.itemid = v.itemid AND r.period IN (p.period, p.previous_period) GROUP BY 1, 2, 3)
SELECT *, distance > {SHIFT_LEVEL} * sqrt((results + previous_results) / (CAST(results AS DOUBLE) * previous_results))
            AS shifted
FROM (SELECT p.itemid, p.period, previous_period, results, previous_results,
             max(abs(n / results - b / previous_results)) AS distance
      FROM g JOIN p ON p.itemid = g.itemid AND p.period = g.period GROUP BY 1, 2, 3, 4, 5)
"""
