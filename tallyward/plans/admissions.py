"""Hospital stays: length of stay, in-hospital deaths and patients per admission type.

Length of stay is ``dischtime - admittime`` in hours (microsecond precision).  A stay that
ends before it starts is kept in every figure and also counted in ``negative_stays``, so a
feed with swapped or shifted timestamps shows up instead of vanishing.  Quantiles are
exact and computed with the distributed operator, so the most common admission type is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators.quantiles import quantiles_from_counts, stored_value_counts
from tallyward.sources.tables import read_table


def admissions_profile_frame(admissions: DataFrame) -> DataFrame:
    los = (F.expr("timestampdiff(MICROSECOND, admittime, dischtime)").cast("double")
           / F.lit(3600.0 * 1e6))
    stays = admissions.select("admission_type", "subject_id", "hospital_expire_flag", los.alias("los_hours"))
    stats = stays.groupBy("admission_type").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("subject_id").alias("patients"),
        F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"),
        F.avg("los_hours").alias("mean_los_hours"),
        F.count_if(F.col("los_hours") < 0).alias("negative_stays"),
    ).withColumn("mortality_pct", F.lit(100.0) * F.col("deaths").cast("double") / F.col("stays").cast("double"))
    qs = quantiles_from_counts(
        stored_value_counts(stays, ["admission_type"], "los_hours"), ["admission_type"], [0.5, 0.9]).select(
        "admission_type", F.col("quantiles")[0].alias("median_los_hours"),
        F.col("quantiles")[1].alias("p90_los_hours"))
    return stats.join(qs, stats["admission_type"].eqNullSafe(qs["admission_type"]), "left").select(
        stats["admission_type"], "stays", "patients", "deaths", "mortality_pct", "mean_los_hours",
        "median_los_hours", "p90_los_hours", "negative_stays")


def admissions_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Stays, patients, deaths, mortality % and length-of-stay figures per admission type."""
    return admissions_profile_frame(read_table(spark, folder, "admissions"))


ADMISSIONS_PROFILE_SQL = """
WITH s AS (SELECT admission_type, subject_id, hospital_expire_flag,
                  CAST(epoch_us(dischtime) - epoch_us(admittime) AS DOUBLE) / (3600.0 * 1e6) AS los_hours
           FROM admissions)
SELECT admission_type, count(*) AS stays, count(DISTINCT subject_id) AS patients,
       count(*) FILTER (WHERE hospital_expire_flag = 1) AS deaths,
       100 * CAST(count(*) FILTER (WHERE hospital_expire_flag = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE)
         AS mortality_pct,
       avg(los_hours) AS mean_los_hours, quantile_cont(los_hours, 0.5) AS median_los_hours,
       quantile_cont(los_hours, 0.9) AS p90_los_hours,
       count(*) FILTER (WHERE los_hours < 0) AS negative_stays
FROM s GROUP BY admission_type
"""
