"""Plan checks: no query evaluates Python per row, and scans read only the columns they use."""

import os

import pytest

from tallyward.plans import admissions, catalog, diagnoses, labs, patients, quality

QUERIES = [
    diagnoses.top_diagnoses, diagnoses.code_pair_counts, diagnoses.diagnoses_with_titles,
    diagnoses.deceased_top_diagnoses, patients.patient_features, patients.describe_features,
    patients.mortality_box_stats, patients.age_histogram, patients.age_density,
    labs.lab_item_stats, labs.lab_top_letter_values, labs.potassium_outliers,
    quality.quality_report, quality.duplicate_rows, catalog.key_linkage_query,
    catalog.table_catalog, admissions.admissions_profile,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, data_dir, query):
    plan = query(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_diagnosis_scan_is_pruned_and_filtered(spark, data_dir):
    df = diagnoses.top_diagnoses(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "diagnoses_icd" in line][0]
    assert "ReadSchema: struct<icd_code:string,icd_version:string>" in scan
    assert "PushedFilters: [IsNotNull(icd_code)" in scan
