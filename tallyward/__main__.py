"""Run one query or job over a folder of tables from the command line.

    python -m tallyward <query> <folder> [--out <path>] [--show N]

With ``--out`` the result is written as Parquet (replacing earlier output); otherwise the
first rows are printed.  ``python -m tallyward --list`` names every query.
"""

from __future__ import annotations

import argparse
import sys

from tallyward.plans import (admissions, catalog, diagnoses, ingest, jobs, key_discovery, labs, patients,
                             quality, readmission_risk, report, stay_features, surveillance, timelines)
from tallyward.streaming import ingest_stream, lab_counts

QUERIES = {
    "patient_features": patients.patient_features, "deceased_patients": patients.deceased_patients,
    "deceased_diagnoses": patients.deceased_diagnoses, "visits_per_patient": patients.visits_per_patient,
    "describe_features": patients.describe_features, "visits_by_mortality": patients.visits_by_mortality,
    "deaths_by_month": patients.deaths_by_month, "mortality_summary": patients.mortality_summary,
    "gender_distribution": patients.gender_distribution, "age_summary": patients.age_summary,
    "age_histogram": patients.age_histogram, "age_density": patients.age_density,
    "age_diagnoses_points": patients.age_diagnoses_points, "mortality_box_stats": patients.mortality_box_stats,
    "age_diagnoses_correlation": patients.age_diagnoses_correlation, "patient_preview": patients.patient_preview,
    "top_diagnoses": diagnoses.top_diagnoses, "top_diagnoses_lines": diagnoses.top_diagnoses_lines,
    "code_pair_counts": diagnoses.code_pair_counts, "diagnoses_with_titles": diagnoses.diagnoses_with_titles,
    "dataset_overview": diagnoses.dataset_overview, "diagnoses_per_patient": diagnoses.diagnoses_per_patient,
    "untitled_code_pairs": diagnoses.untitled_code_pairs, "duplicate_title_keys": diagnoses.duplicate_title_keys,
    "approx_distinct_codes": diagnoses.approx_distinct_codes,
    "deceased_top_diagnoses": diagnoses.deceased_top_diagnoses,
    "table_catalog": catalog.table_catalog, "missing_by_column": catalog.missing_by_column_query,
    "top_missing_columns": catalog.top_missing_columns, "column_info": catalog.column_info_query,
    "key_linkage": catalog.key_linkage_query,
    "ingest_patients": ingest.ingest_patients, "ingest_diagnoses": ingest.ingest_diagnoses,
    "ingest_icd_titles": ingest.ingest_icd_titles, "dead_letters": ingest.dead_letters,
    "validation_summary": ingest.validation_summary, "csv_fields": ingest.csv_fields,
    "typed_patients_scan": ingest.typed_patients_scan,
    "profiling_report": report.profiling_report, "report_metrics": report.report_metrics,
    "cohort_analysis": jobs.cohort_analysis, "data_audit": jobs.data_audit, "lab_profile": jobs.lab_profile,
    "labs_with_labels": labs.labs_with_labels, "top_lab_labels": labs.top_lab_labels,
    "top_lab_rows": labs.top_lab_rows, "lab_top_letter_values": labs.lab_top_letter_values,
    "potassium_outliers": labs.potassium_outliers, "lab_numeric_values": labs.lab_numeric_values,
    "lab_item_stats": labs.lab_item_stats, "approx_lab_quantiles": labs.approx_lab_quantiles,
    "quality_report": quality.quality_report, "gender_violations": quality.gender_violations,
    "age_violations": quality.age_violations, "orphan_diagnoses": quality.orphan_diagnoses,
    "patients_without_diagnoses": quality.patients_without_diagnoses,
    "duplicate_rows": quality.duplicate_rows, "orphan_lab_items": quality.orphan_lab_items,
    "null_patterns": quality.null_patterns_query, "admissions_profile": admissions.admissions_profile,
    "key_discovery": key_discovery.key_discovery, "timeline_conflicts": timelines.timeline_conflicts,
    "lab_delta_check": timelines.lab_delta_check,
    
    "excess_mortality": surveillance.excess_mortality, "publishable_mortality": surveillance.publishable_mortality,
    "lab_drift": surveillance.lab_drift, "first_day_features": stay_features.first_day_features,
    "readmission_risk": readmission_risk.readmission_risk, "redrive_dead_letters": ingest.redrive_dead_letters,
    "lab_turnaround": labs.lab_turnaround, "lab_label_stats": labs.lab_label_stats,
    "feed_reconciliation": quality.feed_reconciliation,
    "streaming_ingest": ingest_stream.streaming_ingest,
    "lab_hourly_counts_stream": lab_counts.lab_hourly_counts_stream,
}
"""Every query and job by name."""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyward")
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(QUERIES)))
        return 0
    if args.query not in QUERIES or not args.folder:
        parser.error(f"unknown query {args.query!r} or missing folder; use --list")
    from tallyward.session import build_session
    spark = build_session()
    result = QUERIES[args.query](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
