"""Events of a patient in time: records that contradict each other, and lab values that jump.

Every check orders a patient's records once and compares neighbours, instead of joining a table with itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.sources.tables import read_table

JUMP = 5
"""Factor between neighbouring results of one test from which a result is suspicious."""


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """``subject_id, hadm_id`` of stays during which the patient has another one.

    Two stays overlap when each starts strictly before the other ends.  In order of their starts, a stay overlaps an earlier
    one if the latest end so far lies after its start, and a later one if the next start lies before its end.  A stay that
    ends no later than it starts can only lie within a proper one, so it takes its end as its place in the order.
    """
    start, end = F.col("admittime"), F.col("dischtime")
    rows = stays.select("subject_id", "hadm_id", "admittime", "dischtime").distinct() \
        .withColumn("lasts", end > start).withColumn("at", F.least(start, end))
    patient, before = Window.partitionBy("subject_id"), (Window.unboundedPreceding, -1)
    earlier = patient.orderBy("at", "lasts", "hadm_id").rowsBetween(*before)
    later = patient.orderBy(F.desc("at"), F.desc("lasts"), F.desc("hadm_id")).rowsBetween(*before)
    latest_end, next_start = F.max(F.when(F.col("lasts"), end)).over(earlier), F.min(start).over(later)
    return rows.select("subject_id", "hadm_id", "lasts", start, end, latest_end.alias("latest_end"),
                       next_start.alias("next_start")) \
        .where((F.col("latest_end") > start) | (F.col("lasts") & (F.col("next_start") < end))).select("subject_id", "hadm_id")


def timeline_conflicts_frame(patients: DataFrame, admissions: DataFrame, dx: DataFrame, labs: DataFrame) -> DataFrame:
    """``check_name, subject_id, record_id`` of stays, diagnoses and lab results that contradict another record.

    ``stay_after_death`` and ``lab_after_death`` begin on a day after the patient's death; ``death_date_differs`` holds stays
    with a time of death on another day than the patient's, or for a patient not known to be dead;
    ``stays_overlap`` holds stays of one patient at the same time; ``lab_of_other_patient`` and
    ``diagnosis_of_other_patient`` name a stay that belongs to somebody else.  Records of unknown patients or
    stays are passed over where the check needs them.  A record is listed once per check, however often it was delivered.
    """
    known = patients.groupBy("subject_id").agg(F.max("dod").alias("dod"))
    dead = known.where("dod IS NOT NULL")
    stays = admissions.select("subject_id", F.col("hadm_id").alias("record_id"), "admittime", "deathtime")
    results = labs.select("subject_id", "hadm_id", F.col("labevent_id").alias("record_id"), "charttime")
    owners = admissions.select("hadm_id", F.col("subject_id").alias("owner")).distinct()
    died = F.to_date("deathtime")
    checks = {
        "stay_after_death": stays.join(dead, "subject_id").where(F.to_date("admittime") > F.col("dod")),
        "lab_after_death": results.join(dead, "subject_id").where(F.to_date("charttime") > F.col("dod")),
        "death_date_differs": stays.where("deathtime IS NOT NULL").join(known, "subject_id").where(~died.eqNullSafe(F.col("dod"))),
        "stays_overlap": overlapping_stays(admissions).withColumnRenamed("hadm_id", "record_id"),
        "lab_of_other_patient": results.join(owners, "hadm_id").where("subject_id <> owner"),
        "diagnosis_of_other_patient": dx.select("subject_id", "hadm_id", F.col("hadm_id").alias("record_id")).distinct()
        .join(owners, "hadm_id").where("subject_id <> owner"),
    }
    return reduce(DataFrame.unionByName, (found.select(F.lit(name).alias("check_name"), "subject_id", "record_id")
                                          for name, found in checks.items())).distinct()


def timeline_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return timeline_conflicts_frame(*(read_table(spark, folder, t) for t in
                                      ("patients", "admissions", "diagnoses_icd", "labevents")))


def lab_delta_frame(labs: DataFrame) -> DataFrame:
    """Results at least :data:`JUMP` times as high or as low as the patient's previous result of the same test.

    Only positive results count, each once however often it was delivered.  They are ordered by ``charttime``, then
    ``labevent_id``.  Copies meet in the same task as their neighbours, so the rows move once.
    """
    test = ["subject_id", "itemid"]
    results = labs.select("labevent_id", *test, "charttime", "valuenum").where("valuenum > 0 AND NOT isnan(valuenum)") \
        .repartition(*test).distinct()
    order = Window.partitionBy(*test).orderBy("charttime", "labevent_id")
    value, previous = F.col("valuenum"), F.col("previous_valuenum")
    return results.withColumn("previous_labevent_id", F.lag("labevent_id").over(order)) \
        .withColumn("previous_valuenum", F.lag("valuenum").over(order)) \
        .where((value >= JUMP * previous) | (JUMP * value <= previous)).select(
            "labevent_id", *test, "charttime", "valuenum", "previous_labevent_id", "previous_valuenum",
            (value / previous).alias("ratio"))


def lab_delta_check(spark: SparkSession, folder: str) -> DataFrame:
    return lab_delta_frame(read_table(spark, folder, "labevents"))


TIMELINE_CONFLICTS_SQL = """
WITH p AS (SELECT subject_id, max(dod) AS dod FROM patients GROUP BY 1)
SELECT 'stay_after_death' AS check_name, a.subject_id, a.hadm_id AS record_id
FROM admissions a JOIN p USING (subject_id) WHERE CAST(a.admittime AS DATE) > p.dod
UNION SELECT 'lab_after_death', l.subject_id, l.labevent_id
FROM labevents l JOIN p USING (subject_id) WHERE CAST(l.charttime AS DATE) > p.dod
UNION SELECT 'death_date_differs', a.subject_id, a.hadm_id
FROM admissions a JOIN p USING (subject_id)
WHERE a.deathtime IS NOT NULL AND CAST(a.deathtime AS DATE) IS DISTINCT FROM p.dod
UNION SELECT 'stays_overlap', a.subject_id, a.hadm_id
FROM admissions a JOIN admissions b ON a.subject_id = b.subject_id AND a.hadm_id <> b.hadm_id
WHERE a.admittime < b.dischtime AND b.admittime < a.dischtime
UNION SELECT 'lab_of_other_patient', l.subject_id, l.labevent_id
FROM labevents l JOIN admissions a ON l.hadm_id = a.hadm_id WHERE l.subject_id <> a.subject_id
UNION SELECT 'diagnosis_of_other_patient', d.subject_id, d.hadm_id
FROM diagnoses_icd d JOIN admissions a ON d.hadm_id = a.hadm_id WHERE d.subject_id <> a.subject_id
"""

LAB_DELTA_CHECK_SQL = f"""
WITH r AS (SELECT DISTINCT labevent_id, subject_id, itemid, charttime, valuenum FROM labevents
           WHERE valuenum > 0 AND NOT isnan(valuenum)),
n AS (SELECT *, lag(labevent_id) OVER w AS previous_labevent_id, lag(valuenum) OVER w AS previous_valuenum
      FROM r WINDOW w AS (PARTITION BY subject_id, itemid ORDER BY charttime, labevent_id))
SELECT *, valuenum / previous_valuenum AS ratio FROM n
WHERE valuenum >= {JUMP} * previous_valuenum OR {JUMP} * valuenum <= previous_valuenum
"""
