"""Whole analyses as batch jobs: the cohort study, the multi-table audit, the lab profile.

A job computes its shared intermediate once, writes it below its output folder and reads
it back, so later sections start from a stored table instead of recomputing lineage, and
a lost executor costs one task rather than the whole chain.  Each section is then written
as its own Parquet table (replaced on rerun).  The returned DataFrame is the manifest:
one row per section with its row count and location.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators.profiling import missing_by_column, table_summary
from tallyward.plans import catalog, diagnoses, labs, patients, quality
from tallyward.session import work_dir
from tallyward.sources.tables import read_table

MANIFEST_SCHEMA = "section string, rows long, path string"


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _write_sections(spark: SparkSession, sections: dict, out_dir: str) -> DataFrame:
    rows = []
    for name, build in sections.items():
        path = posixpath.join(out_dir, name)
        stored = _store(spark, build(), path)
        rows.append((name, stored.count(), path))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def cohort_analysis_job(spark: SparkSession, patients_df: DataFrame, dx: DataFrame,
                        dictionary: DataFrame, out_dir: str) -> DataFrame:
    """Quality checks, per-patient features, distributions, death months, deceased top titles."""
    features = _store(spark, patients.patient_features_frame(patients_df, dx),
                      posixpath.join(out_dir, "patient_features"))
    sections = {
        "patient_preview": lambda: patients.patient_preview_frame(patients_df),
        "column_info": lambda: catalog.column_info_frame({"patients": patients_df, "diagnoses_icd": dx}),
        "null_patterns": lambda: quality.null_patterns_frame(patients_df),
        "quality_report": lambda: quality.quality_report_frame(patients_df, dx),
        "describe_features": lambda: patients.describe_features_frame(features),
        "age_histogram": lambda: patients.age_histogram_frame(patients_df),
        "age_density": lambda: patients.age_density_frame(patients_df),
        "age_diagnoses_points": lambda: patients.age_diagnoses_points_frame(features),
        "age_diagnoses_correlation": lambda: patients.age_diagnoses_correlation_frame(features),
        "mortality_box_stats": lambda: patients.mortality_box_stats_frame(features),
        "deaths_by_month": lambda: patients.deaths_by_month_frame(patients_df),
        "deceased_top_diagnoses": lambda: diagnoses.deceased_top_diagnoses_frame(patients_df, dx, dictionary),
        "visits_by_mortality": lambda: patients.visits_by_mortality_frame(features),
    }
    manifest = _write_sections(spark, sections, out_dir)
    first = spark.createDataFrame([("patient_features", features.count(),
                                    posixpath.join(out_dir, "patient_features"))], MANIFEST_SCHEMA)
    return first.unionByName(manifest)


def cohort_analysis(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return cohort_analysis_job(
        spark, read_table(spark, folder, "patients"), read_table(spark, folder, "diagnoses_icd"),
        read_table(spark, folder, "d_icd_diagnoses"), out_dir or work_dir(spark, "cohort_analysis", folder))


def lab_profile_job(spark: SparkSession, labs_df: DataFrame, items: DataFrame, out_dir: str) -> DataFrame:
    """Labelled numeric results once, then top tests, letter values, pooled potassium outliers."""
    numeric = _store(spark, labs_df.select("labevent_id", "subject_id", "itemid", "valuenum")
                     .where(F.col("valuenum").isNotNull() & ~F.isnan("valuenum")),
                     posixpath.join(out_dir, "numeric_labs"))
    sections = {
        "top_lab_labels": lambda: labs.top_lab_labels_frame(numeric, items),
        "lab_top_letter_values": lambda: labs.lab_top_letter_values_frame(numeric, items),
        "potassium_outliers": lambda: labs.potassium_outliers_frame(numeric, items),
        "lab_item_stats": lambda: labs.lab_item_stats_frame(numeric),
        "orphan_lab_items": lambda: quality.orphan_lab_items_frame(labs_df, items),
    }
    return _write_sections(spark, sections, out_dir)


def lab_profile(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return lab_profile_job(spark, read_table(spark, folder, "labevents"),
                           read_table(spark, folder, "d_labitems"),
                           out_dir or work_dir(spark, "lab_profile", folder))


def data_audit_job(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Catalog, key links and missing-value ranking of every table, then the lab profile."""
    stats = _store(spark, catalog.all_column_stats(tables), posixpath.join(out_dir, "column_stats"))
    sections = {
        "table_catalog": lambda: table_summary(stats),
        "missing_by_column": lambda: missing_by_column(stats),
        "top_missing_columns": lambda: missing_by_column(stats)
        .orderBy(F.col("missing_pct").desc(), "table_name", "column_name").limit(20),
        "key_linkage": lambda: catalog.key_linkage_frame(tables),
    }
    manifest = _write_sections(spark, sections, out_dir)
    if "labevents" in tables and "d_labitems" in tables:
        manifest = manifest.unionByName(lab_profile_job(
            spark, tables["labevents"], tables["d_labitems"], posixpath.join(out_dir, "labs")))
    return manifest


def data_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return data_audit_job(spark, catalog.hospital_tables(spark, folder),
                          out_dir or work_dir(spark, "data_audit", folder))

