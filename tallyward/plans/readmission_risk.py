"""Risk that a patient returns within thirty days of leaving hospital, learned from past stays.

A discharge is described by what was known when the patient left: age, gender, the stay itself, and earlier stays with their
diagnoses.  Patients are dealt into folds, and each fold is scored by a model that learned from the others, so no
patient's own stays shape their risk.  A last model, learned from all stays, is saved for later discharges.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.plans.outcomes import RETURN_HOURS, coded_stays, with_next_admission
from tallyward.plans.patients import normalized_gender
from tallyward.plans.stay_features import count_until
from tallyward.session import work_dir
from tallyward.sources.tables import read_table

FOLDS = 3
FORMULA = ("label ~ gender + admission_type + discharge_location + insurance + age + log_hours + log_earlier_stays + "
           "log_earlier_diagnoses + log_days_since + first_stay")


def discharges(patients: DataFrame, admissions: DataFrame, dx: DataFrame) -> DataFrame:
    """One row per stay that the patient left alive, with the columns of :data:`FORMULA` and ``readmitted``.

    Diagnoses count from the discharge of the stay they belong to, so this stay's own ones are left out.
    """
    stays = with_next_admission(admissions.select(
        "hadm_id", "subject_id", "admittime", "dischtime", "hospital_expire_flag", "admission_type", "discharge_location",
        "insurance")).where("hospital_expire_flag = 0")
    ended = admissions.select("hadm_id", "subject_id", F.col("dischtime").alias("at"))
    coded = coded_stays(dx).join(ended, "hadm_id").groupBy("subject_id", "icd_code", "icd_version").agg(F.min("at").alias("at"))
    counted = count_until(count_until(stays, ended, "earlier_stays"), coded, "earlier_diagnoses")
    latest_end = F.max("dischtime").over(Window.partitionBy("subject_id").orderBy("admittime", "hadm_id")
                                         .rowsBetween(Window.unboundedPreceding, -1))
    people = patients.groupBy("subject_id").agg(F.max(normalized_gender()).alias("gender"), F.max("anchor_age").alias("anchor_age"),
                                                F.max("anchor_year").alias("anchor_year"))
    days_since = F.greatest(F.datediff("admittime", latest_end), F.lit(0))
    hours = F.greatest(F.expr("timestampdiff(HOUR, admittime, dischtime)"), F.lit(0))
    age = F.col("anchor_age") + F.year("admittime") - F.col("anchor_year")
    soon = F.coalesce(F.col("next_admission") <= F.col("dischtime") + F.expr(f"INTERVAL '{RETURN_HOURS}' HOUR"), F.lit(False))
    text = lambda c: F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit("unknown")).alias(c)
    return counted.withColumn("days_since", days_since).join(people, "subject_id", "left").select(
        "hadm_id", "subject_id", soon.alias("readmitted"), soon.cast("double").alias("label"),
        *map(text, ["gender", "admission_type", "discharge_location", "insurance"]),
        F.coalesce(age, F.lit(60)).cast("double").alias("age"), F.log1p(hours).alias("log_hours"),
        F.log1p("earlier_stays").alias("log_earlier_stays"), F.log1p("earlier_diagnoses").alias("log_earlier_diagnoses"),
        F.log1p(F.coalesce("days_since", F.lit(3650))).alias("log_days_since"),
        F.col("days_since").isNull().cast("double").alias("first_stay"))


def fit_risk(rows: DataFrame) -> PipelineModel | None:
    """A model of ``readmitted`` for :func:`discharges` rows; None if they hold one outcome only."""
    if rows.select("label").distinct().count() < 2:
        return None
    formula = RFormula(formula=FORMULA, featuresCol="features", labelCol="outcome", handleInvalid="keep")
    return Pipeline(stages=[formula, LogisticRegression(labelCol="outcome", regParam=0.001)]).fit(rows)


def score_risk(rows: DataFrame, model: PipelineModel | None, otherwise: float) -> DataFrame:
    """``hadm_id, subject_id, readmitted, risk``; every risk is ``otherwise`` without a model."""
    if model is None:
        return rows.select("hadm_id", "subject_id", "readmitted", F.lit(otherwise).alias("risk"))
    return model.transform(rows).select("hadm_id", "subject_id", "readmitted", vector_to_array("probability")[1].alias("risk"))


def readmission_risk_job(patients: DataFrame, admissions: DataFrame, dx: DataFrame, out_dir: str) -> DataFrame:
    """Score every discharge and save the model for later ones in ``out_dir/model``, replacing an earlier one."""
    rows = discharges(patients, admissions, dx).withColumn(
        "fold", F.pmod(F.xxhash64("subject_id"), F.lit(FOLDS))).checkpoint(eager=True)
    share = rows.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    scored = [score_risk(rows.where(F.col("fold") == fold), fit_risk(rows.where(F.col("fold") != fold)), share)
              for fold in range(FOLDS)]
    model = fit_risk(rows)
    if model:
        model.write().overwrite().save(posixpath.join(out_dir, "model"))
    return reduce(DataFrame.unionByName, scored)


def readmission_risk(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return readmission_risk_job(*(read_table(spark, folder, t) for t in ("patients", "admissions", "diagnoses_icd")),
                                out_dir or work_dir(spark, "readmission_risk", folder))
