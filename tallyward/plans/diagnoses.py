"""Coded-diagnosis queries: code-pair frequencies, titles, top-ten lists and dictionary checks.

A countable diagnosis row has a code that is neither NULL nor empty and a revision that is
exactly ``9`` or ``10``; its code is stripped of surrounding white space, so a blank code
counts as ``''``.  A usable dictionary row has a non-empty code, revision ``9`` or ``10`` and
a non-empty title; its key is (stripped code, revision) and its title is stripped.  Codes
and revisions compare as text by code point, so ``'9'`` outranks ``'10'`` and leading
zeros matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.text import pad_left, pad_right, rounded_ratio, strip_ws
from tallyward.operators.joins import combine_rows, lookup_default
from tallyward.plans.sqltext import VALID_DIAGNOSIS_SQL, VALID_TITLE_SQL, round1_sql, strip_sql
from tallyward.sources.tables import read_table

KEYS = ["icd_code", "icd_version"]
UNKNOWN = "Unknown"
"""Title shown for a code pair the dictionary does not know."""


def valid_diagnoses(dx: DataFrame) -> DataFrame:
    """Countable diagnosis rows with the code stripped."""
    code, version = F.col("icd_code"), F.col("icd_version")
    ok = code.isNotNull() & (code != "") & version.isin("9", "10")
    return dx.where(ok).withColumn("icd_code", strip_ws(code))


def title_entries(dictionary: DataFrame) -> DataFrame:
    """Usable dictionary rows as ``icd_code, icd_version, title`` (all entries kept)."""
    code, version, title = F.col("icd_code"), F.col("icd_version"), F.col("long_title")
    ok = (code.isNotNull() & (code != "") & version.isin("9", "10")
          & title.isNotNull() & (title != ""))
    return dictionary.where(ok).select(strip_ws(code).alias("icd_code"), "icd_version",
                                       strip_ws(title).alias("title"))


def code_pair_counts_frame(dx: DataFrame) -> DataFrame:
    """Rows and distinct patients per (code, revision)."""
    return valid_diagnoses(dx).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("freq"), F.count_distinct("subject_id").alias("patients"))


def rank_top_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest (freq, code, revision) tuples of cleaned pair rows, with ``rank``.

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of k rows per
    task, so the full count table is never sorted.
    """
    counts = pairs.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("freq"))
    order = [F.col("freq").desc(), F.col("icd_code").desc(), F.col("icd_version").desc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def titled_top_pairs(pairs: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """``rank, icd_code, icd_version, freq, title`` of the ``k`` most frequent cleaned pairs.

    ``titles`` holds cleaned ``icd_code, icd_version, title`` entries.  It is first cut
    down to the k keys with a broadcast semi join (the broadcast side is the top-k
    itself), then reduced to one title per key; a miss shows ``Unknown``.
    """
    top = rank_top_pairs(pairs, k)
    wanted = titles.join(F.broadcast(top.select(*KEYS)), KEYS, "left_semi")
    titled = lookup_default(top, wanted, KEYS, "title", UNKNOWN)
    return titled.select("rank", *KEYS, "freq", "title")


def top_diagnoses_frame(dx: DataFrame, dictionary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent countable code pairs with their dictionary titles."""
    return titled_top_pairs(valid_diagnoses(dx), title_entries(dictionary), k)


def format_top_line(code, version, freq, title):
    """``    <code:>8>  |  ICD-<version:<2>  |  <freq:>4> times  |  <title>``; never truncates."""
    return F.concat(F.lit("    "), pad_left(code, 8), F.lit("  |  ICD-"), pad_right(version, 2),
                    F.lit("  |  "), pad_left(freq.cast("string"), 4), F.lit(" times  |  "), title)


def top_lines(top: DataFrame) -> DataFrame:
    """``rank, line``: fixed-width report lines of a titled top list."""
    return top.select("rank", format_top_line(F.col("icd_code"), F.col("icd_version"),
                                              F.col("freq"), F.col("title")).alias("line"))


def top_diagnoses_lines_frame(dx: DataFrame, dictionary: DataFrame, k: int = 10) -> DataFrame:
    return top_lines(top_diagnoses_frame(dx, dictionary, k))


def diagnoses_with_titles_frame(dx: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every countable diagnosis row with its title, ``Unknown`` for a miss; rows never multiply."""
    titled = lookup_default(valid_diagnoses(dx), title_entries(dictionary), KEYS, "title", UNKNOWN)
    return titled.select("subject_id", "hadm_id", "seq_num", "icd_code", "icd_version", "title")


def untitled_code_pairs_frame(dx: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Code pairs with no usable dictionary title, with their rows and distinct patients."""
    keys = title_entries(dictionary).select(*KEYS).distinct()
    return code_pair_counts_frame(dx).join(keys, KEYS, "left_anti")


def duplicate_title_keys_frame(dictionary: DataFrame) -> DataFrame:
    """Dictionary keys held by two or more usable rows, with the number of distinct titles."""
    return (title_entries(dictionary).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("title").alias("titles"))
            .where(F.col("entries") >= 2))


def approx_distinct_codes_frame(dx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct codes per revision (relative std error ``rsd``).

    The sketch is merged map-side, so memory is fixed per revision whatever the volume;
    the estimate is deterministic for the same input.
    """
    return valid_diagnoses(dx).groupBy("icd_version").agg(
        F.approx_count_distinct("icd_code", rsd).cast("double").alias("distinct_codes"))


def dataset_overview_frame(patients: DataFrame, dx: DataFrame) -> DataFrame:
    """Patient rows, diagnosis rows, countable diagnosis rows and distinct countable pairs."""
    code, version = F.col("icd_code"), F.col("icd_version")
    ok = code.isNotNull() & (code != "") & version.isin("9", "10")
    pair = F.when(ok, F.struct(strip_ws(code).alias("c"), version.alias("v")))
    dx_stats = dx.agg(F.count(F.lit(1)).alias("diagnosis_rows"),
                      F.count_if(ok).alias("valid_diagnoses"),
                      F.count_distinct(pair).alias("code_pairs"))
    return combine_rows(patients.agg(F.count(F.lit(1)).alias("patient_rows")), dx_stats).select(
        "patient_rows", "diagnosis_rows", "valid_diagnoses", "code_pairs")


def diagnoses_per_patient_frame(dx: DataFrame) -> DataFrame:
    """Distinct patients, countable rows and their rounded ratio (0 with no rows)."""
    stats = valid_diagnoses(dx).agg(F.count_distinct("subject_id").alias("patients"),
                                    F.count(F.lit(1)).alias("diagnoses"))
    return stats.withColumn("mean", rounded_ratio(F.col("diagnoses"), F.col("patients")))


def deceased_top_diagnoses_frame(patients: DataFrame, dx: DataFrame, dictionary: DataFrame,
                                 k: int = 10) -> DataFrame:
    """Top ``k`` titles among diagnoses of deceased patients, counting rows by exact title.

    Diagnoses are counted per exact (code, revision) first, so the join to the dictionary
    moves one row per pair; a dictionary key held twice counts its rows twice, and pairs
    without a titled match drop out.  Ties go to the smaller title.
    """
    deceased = patients.where(F.col("dod").isNotNull()).select("subject_id").distinct()
    pairs = (dx.join(deceased, "subject_id", "left_semi")
             .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_rows")))
    titled = pairs.join(dictionary.where(F.col("long_title").isNotNull())
                        .select(*KEYS, "long_title"), KEYS)
    per_title = titled.groupBy("long_title").agg(F.sum("_rows").cast("long").alias("freq"))
    order = [F.col("freq").desc(), F.col("long_title").asc()]
    top = per_title.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "long_title", "freq")


# ---------------------------------------------------------------------------------------
# Queries over a folder of tables.


def _dx(spark, folder):
    return read_table(spark, folder, "diagnoses_icd")


def _dict(spark, folder):
    return read_table(spark, folder, "d_icd_diagnoses")


def _patients(spark, folder):
    return read_table(spark, folder, "patients")


def code_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return code_pair_counts_frame(_dx(spark, folder))


def top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return top_diagnoses_frame(_dx(spark, folder), _dict(spark, folder))


def top_diagnoses_lines(spark: SparkSession, folder: str) -> DataFrame:
    return top_diagnoses_lines_frame(_dx(spark, folder), _dict(spark, folder))


def diagnoses_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    return diagnoses_with_titles_frame(_dx(spark, folder), _dict(spark, folder))


def untitled_code_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return untitled_code_pairs_frame(_dx(spark, folder), _dict(spark, folder))


def duplicate_title_keys(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_title_keys_frame(_dict(spark, folder))


def approx_distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_codes_frame(_dx(spark, folder))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_overview_frame(_patients(spark, folder), _dx(spark, folder))


def diagnoses_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return diagnoses_per_patient_frame(_dx(spark, folder))


def deceased_top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return deceased_top_diagnoses_frame(_patients(spark, folder), _dx(spark, folder),
                                        _dict(spark, folder))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered under their own names.

_VALID_DX = (f"SELECT subject_id, hadm_id, seq_num, {strip_sql('icd_code')} AS icd_code, icd_version "
             f"FROM diagnoses_icd WHERE {VALID_DIAGNOSIS_SQL}")
_TITLES = (f"SELECT {strip_sql('icd_code')} AS icd_code, icd_version, {strip_sql('long_title')} AS title "
           f"FROM d_icd_diagnoses WHERE {VALID_TITLE_SQL}")

CODE_PAIR_COUNTS_SQL = f"""
SELECT icd_code, icd_version, count(*) AS freq, count(DISTINCT subject_id) AS patients
FROM ({_VALID_DX}) d GROUP BY icd_code, icd_version
"""

TOP_DIAGNOSES_SQL = f"""
WITH counts AS (SELECT icd_code, icd_version, count(*) AS freq FROM ({_VALID_DX}) d
                GROUP BY icd_code, icd_version),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY freq DESC, icd_code DESC, icd_version DESC) AS INTEGER) AS rank
        FROM counts ORDER BY rank LIMIT 10),
t AS (SELECT icd_code, icd_version, max(title) AS title FROM ({_TITLES}) x GROUP BY icd_code, icd_version)
SELECT rank, top.icd_code, top.icd_version, freq, coalesce(t.title, 'Unknown') AS title
FROM top LEFT JOIN t ON top.icd_code = t.icd_code AND top.icd_version = t.icd_version
"""

TOP_DIAGNOSES_LINES_SQL = f"""
SELECT rank, '    ' || lpad(icd_code, CAST(greatest(8, length(icd_code)) AS INTEGER), ' ') || '  |  ICD-'
       || rpad(icd_version, CAST(greatest(2, length(icd_version)) AS INTEGER), ' ') || '  |  '
       || lpad(CAST(freq AS VARCHAR), CAST(greatest(4, length(CAST(freq AS VARCHAR))) AS INTEGER), ' ')
       || ' times  |  ' || title AS line
FROM ({TOP_DIAGNOSES_SQL}) q
"""

DIAGNOSES_WITH_TITLES_SQL = f"""
WITH t AS (SELECT icd_code, icd_version, max(title) AS title FROM ({_TITLES}) x GROUP BY icd_code, icd_version)
SELECT d.subject_id, d.hadm_id, d.seq_num, d.icd_code, d.icd_version, coalesce(t.title, 'Unknown') AS title
FROM ({_VALID_DX}) d LEFT JOIN t ON d.icd_code = t.icd_code AND d.icd_version = t.icd_version
"""

UNTITLED_CODE_PAIRS_SQL = f"""
SELECT c.* FROM ({CODE_PAIR_COUNTS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({_TITLES}) t WHERE t.icd_code = c.icd_code AND t.icd_version = c.icd_version)
"""

DUPLICATE_TITLE_KEYS_SQL = f"""
SELECT icd_code, icd_version, count(*) AS entries, count(DISTINCT title) AS titles
FROM ({_TITLES}) t GROUP BY icd_code, icd_version HAVING count(*) >= 2
"""

DATASET_OVERVIEW_SQL = f"""
SELECT (SELECT count(*) FROM patients) AS patient_rows,
       (SELECT count(*) FROM diagnoses_icd) AS diagnosis_rows,
       (SELECT count(*) FROM diagnoses_icd WHERE {VALID_DIAGNOSIS_SQL}) AS valid_diagnoses,
       (SELECT count(*) FROM (SELECT DISTINCT icd_code, icd_version FROM ({_VALID_DX}) d) x) AS code_pairs
"""

DIAGNOSES_PER_PATIENT_SQL = f"""
SELECT count(DISTINCT subject_id) AS patients, count(*) AS diagnoses,
       coalesce({round1_sql('CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT subject_id), 0)')}, 0.0) AS mean
FROM ({_VALID_DX}) d
"""

DECEASED_TOP_DIAGNOSES_SQL = """
WITH dx AS (SELECT * FROM diagnoses_icd d
            WHERE EXISTS (SELECT 1 FROM patients p WHERE p.dod IS NOT NULL AND p.subject_id = d.subject_id)),
per_title AS (SELECT l.long_title, count(*) AS freq FROM dx
              JOIN d_icd_diagnoses l ON dx.icd_code = l.icd_code AND dx.icd_version = l.icd_version
              WHERE l.long_title IS NOT NULL GROUP BY l.long_title)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, long_title ASC) AS INTEGER) AS rank, long_title, freq
FROM per_title ORDER BY rank LIMIT 10
"""
