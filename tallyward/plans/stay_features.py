"""What was known about each hospital stay 24 hours after admission: the table for models that predict deaths in hospital.

Nothing that happened or was stored later enters a row, so a model learns only what it will also know when it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.plans.outcomes import coded_stays
from tallyward.plans.sqltext import VALID_DIAGNOSIS_SQL, strip_sql
from tallyward.sources.tables import read_table

DAY = "INTERVAL '24' HOUR"


def count_until(stays: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """``stays`` with ``name``: how many of the patient's ``events`` (``subject_id, at``) lie at or before ``admittime``.

    Events and admissions stand in one list per patient, in order of time, and a running count is read off at each admission.
    """
    listed = events.select("subject_id", "at", F.lit(1).alias("is_event"), F.lit(None).cast(stays.schema).alias("stay")) \
        .unionByName(stays.select("subject_id", F.col("admittime").alias("at"), F.lit(0).alias("is_event"),
                                  F.struct(*stays.columns).alias("stay")))
    so_far = Window.partitionBy("subject_id").orderBy("at", F.desc("is_event")).rowsBetween(Window.unboundedPreceding, 0)
    return listed.withColumn(name, F.sum("is_event").over(so_far)).where("is_event = 0").select("stay.*", name)


def known_results(stays: DataFrame, labs: DataFrame) -> DataFrame:
    """``hadm_id, results``: each test's latest value that was drawn and stored around the stay's first day.

    A stay covers three calendar days at most here.  Results meet only the stays of their patient and day, so patients with
    many stays and results do not multiply.
    """
    start, end = F.expr(f"admittime - {DAY}"), F.expr(f"admittime + {DAY}")
    days = stays.select("subject_id", "hadm_id", start.alias("start"), end.alias("end")).withColumn(
        "day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    found = labs.where("valuenum IS NOT NULL AND NOT isnan(valuenum)").select(
        "subject_id", "itemid", "labevent_id", "charttime", "storetime", "valuenum", F.to_date("charttime").alias("day")) \
        .join(days, ["subject_id", "day"]).where("charttime BETWEEN start AND end AND storetime <= end")
    latest = found.groupBy("hadm_id", "itemid").agg(F.max_by("valuenum", F.struct("charttime", "labevent_id")).alias("valuenum"))
    return latest.groupBy("hadm_id").agg(F.sort_array(F.collect_list(F.struct("itemid", "valuenum"))).alias("results"))


def first_day_features_frame(patients: DataFrame, admissions: DataFrame, dx: DataFrame, labs: DataFrame) -> DataFrame:
    """One row per stay that lasted at least a day, with ``died`` as the value to predict.

    ``age`` is that in the year of admission.  ``earlier_stays`` and ``earlier_diagnoses`` count what had ended, and been coded
    for ended stays, by the time of admission.  ``results`` lists the latest known value per lab test.
    """
    stays = admissions.where(f"dischtime >= admittime + {DAY} AND coalesce(deathtime >= admittime + {DAY}, true)").select(
        "hadm_id", "subject_id", "admittime", (F.col("hospital_expire_flag") == 1).alias("died"), "admission_type").distinct()
    ended = admissions.select("hadm_id", "subject_id", F.col("dischtime").alias("at")).distinct()
    first_coded = coded_stays(dx).join(ended, "hadm_id").groupBy("subject_id", "icd_code", "icd_version").agg(F.min("at").alias("at"))
    counted = count_until(count_until(stays, ended, "earlier_stays"), first_coded, "earlier_diagnoses")
    people = patients.groupBy("subject_id").agg(F.max("gender").alias("gender"), F.max("anchor_age").alias("anchor_age"),
                                                F.max("anchor_year").alias("anchor_year"))
    age = (F.col("anchor_age") + F.year("admittime") - F.col("anchor_year")).cast("long")
    none = F.array().cast("array<struct<itemid:bigint,valuenum:double>>")
    return counted.join(people, "subject_id", "left").join(known_results(stays, labs), "hadm_id", "left").select(
        "hadm_id", "subject_id", "died", age.alias("age"), "gender", "admission_type", "earlier_stays", "earlier_diagnoses",
        F.coalesce("results", none).alias("results"))


def first_day_features(spark: SparkSession, folder: str) -> DataFrame:
    return first_day_features_frame(*(read_table(spark, folder, t) for t in
                                      ("patients", "admissions", "diagnoses_icd", "labevents")))


FIRST_DAY_FEATURES_SQL = f"""
WITH s AS (SELECT * FROM admissions WHERE dischtime >= admittime + {DAY}
           AND (deathtime IS NULL OR deathtime >= admittime + {DAY})),
d AS (SELECT DISTINCT hadm_id, {strip_sql('icd_code')} AS icd_code, icd_version FROM diagnoses_icd WHERE {VALID_DIAGNOSIS_SQL}),
e AS (SELECT s.hadm_id, count(DISTINCT o.hadm_id) AS earlier_stays, count(DISTINCT (icd_code, icd_version))
             FILTER (WHERE icd_code IS NOT NULL) AS earlier_diagnoses
      FROM s LEFT JOIN admissions o ON o.subject_id = s.subject_id AND o.hadm_id <> s.hadm_id AND o.dischtime <= s.admittime
      LEFT JOIN d ON d.hadm_id = o.hadm_id GROUP BY 1),
l AS (SELECT s.hadm_id, itemid, arg_max(valuenum, (charttime, labevent_id)) AS valuenum
      FROM s JOIN labevents v ON v.subject_id = s.subject_id AND charttime BETWEEN admittime - {DAY} AND admittime + {DAY}
           AND storetime <= admittime + {DAY}
      WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) GROUP BY 1, 2),
r AS (SELECT hadm_id, list({{'itemid': itemid, 'valuenum': valuenum}} ORDER BY itemid) AS results FROM l GROUP BY 1),
p AS (SELECT subject_id, max(gender) AS gender, max(anchor_age) AS anchor_age, max(anchor_year) AS anchor_year
      FROM patients GROUP BY 1)
SELECT s.hadm_id, s.subject_id, hospital_expire_flag = 1 AS died,
       CAST(anchor_age + year(admittime) - anchor_year AS BIGINT) AS age, gender, admission_type, earlier_stays,
       earlier_diagnoses, coalesce(results, []) AS results
FROM s JOIN e USING (hadm_id) LEFT JOIN p ON p.subject_id = s.subject_id LEFT JOIN r ON r.hadm_id = s.hadm_id
"""
