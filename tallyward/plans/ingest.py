"""Validation of the three landing feeds: patients, coded diagnoses and the code dictionary.

Each data line is split as CSV and checked against its feed's ordered rules; the first
failing rule names the error.  Accepted lines become typed records, rejected lines become
dead-letter records ``Error: <message> | Line: <line>``.  Rules per feed:

patients (6 fields: subject_id, gender, anchor_age, anchor_year, anchor_year_group, dod)
  1. at least 6 fields                      ``Expected 6 columns, got N``
  2. field 1 non-empty, all digits           ``Invalid subject_id``
  3. field 2 stripped, upper-cased, M or F   ``Invalid gender: G``
  4. field 3 an integer literal              ``invalid literal for int() with base 10: 'RAW'`` (quoted as Python does)
  5. that integer within 0..120              ``Invalid age: A``

diagnoses (5 fields: subject_id, hadm_id, seq_num, icd_code, icd_version)
  1. at least 5 fields                      ``Expected 5 columns, got N``
  2. field 1 non-empty, all digits           ``Invalid subject_id``
  3. field 4 non-empty                       ``Missing icd_code``
  4. field 5 exactly 9 or 10                 ``Invalid icd_version: RAW``

lookup (3 fields: icd_code, icd_version, long_title)
  1. at least 3 fields                      ``Expected 3 columns, got N``
  2. field 1 non-empty                       ``Missing icd_code``
  3. field 2 exactly 9 or 10                 ``Invalid icd_version: RAW``
  4. field 3 non-empty                       ``Missing long_title``

Checks look at fields as they are; stripping happens afterwards, so a white-space-only
code or title passes and is stored as the empty string.  Extra fields are ignored.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.csv_fields import field_sql, split_csv_sql
from tallyward.functions.text import (
    digits_in_range_sql, int_literal_digits_sql, is_digits_sql, is_int_literal_sql, literal_sql, strip_sql,
    strip_ws,
)
from tallyward.operators.validation import SqlRule, first_failure_sql
from tallyward.plans.sqltext import (
    duck_digits_in_range, duck_field, duck_int_digits, duck_int_ok, duck_is_digits, duck_literal, duck_split_sql,
)
from tallyward.plans.sqltext import strip_sql as duck_strip
from tallyward.session import work_dir
from tallyward.sources.feeds import DIAGNOSES, FEEDS, LOOKUP, PATIENTS, Feed, data_lines, tag_feeds
from tallyward.sources.sinks import dead_letter_record, write_dead_letters
from tallyward.sources.tables import read_table

VERSIONS = ["9", "10"]
"""The accepted ICD revision labels."""
_VERSIONS_SQL = ", ".join(f"'{v}'" for v in VERSIONS)


def _expected(n_fields: int) -> str:
    return f"concat('Expected {n_fields} columns, got ', CAST(n_fields AS STRING))"


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", F.expr(split_csv_sql("line"))).withColumn(
        "n_fields", F.size("fields"))


def _f(i: int) -> str:
    return field_sql("fields", i)


# Per-feed working columns, computed once per line before the rules run: raw fields, their
# stripped forms and the canonical age digits.  Rules and records refer to these names, so
# no field is split, stripped or parsed twice for one line.
PREP = {
    PATIENTS.name: [
        ("_p_id", _f(1)), ("_p_gender", f"upper({strip_sql(_f(2))})"), ("_p_age_raw", _f(3)),
        ("_p_age", strip_sql(_f(3))), ("_p_dod", strip_sql(_f(6))),
    ],
    DIAGNOSES.name: [("_d_id", _f(1)), ("_d_code", _f(4)), ("_d_version", _f(5))],
    LOOKUP.name: [("_l_code", _f(1)), ("_l_version", _f(2)), ("_l_title", _f(3))],
}
DERIVED = {
    PATIENTS.name: [("_p_age_ok", is_int_literal_sql("_p_age", stripped=True)),
                    ("_p_age_digits", int_literal_digits_sql("_p_age", stripped=True))],
    DIAGNOSES.name: [],
    LOOKUP.name: [],
}


def patient_rules() -> list[SqlRule]:
    return [
        SqlRule("n_fields >= 6", _expected(6)),
        SqlRule(is_digits_sql("_p_id"), "'Invalid subject_id'"),
        SqlRule("_p_gender IN ('M', 'F')", "concat('Invalid gender: ', _p_gender)"),
        SqlRule("_p_age_ok", f"concat('invalid literal for int() with base 10: ', {literal_sql('_p_age_raw')})"),
        SqlRule(digits_in_range_sql("_p_age_digits", 0, 120), "concat('Invalid age: ', _p_age_digits)"),
    ]


def diagnosis_rules() -> list[SqlRule]:
    return [
        SqlRule("n_fields >= 5", _expected(5)),
        SqlRule(is_digits_sql("_d_id"), "'Invalid subject_id'"),
        SqlRule("_d_code <> ''", "'Missing icd_code'"),
        SqlRule(f"_d_version IN ({_VERSIONS_SQL})", "concat('Invalid icd_version: ', _d_version)"),
    ]


def lookup_rules() -> list[SqlRule]:
    return [
        SqlRule("n_fields >= 3", _expected(3)),
        SqlRule("_l_code <> ''", "'Missing icd_code'"),
        SqlRule(f"_l_version IN ({_VERSIONS_SQL})", "concat('Invalid icd_version: ', _l_version)"),
        SqlRule("_l_title <> ''", "'Missing long_title'"),
    ]


RULES = {PATIENTS.name: patient_rules, DIAGNOSES.name: diagnosis_rules, LOOKUP.name: lookup_rules}


def _records(feed: Feed) -> list[str]:
    if feed is PATIENTS:
        return ["_p_id AS subject_id", "_p_gender AS gender", "try_cast(_p_age_digits AS INT) AS age",
                "CASE WHEN _p_dod <> '' THEN _p_dod END AS dod"]
    if feed is DIAGNOSES:
        return ["_d_id AS subject_id", f"{strip_sql('_d_code')} AS icd_code", "_d_version AS icd_version"]
    return [f"{strip_sql('_l_code')} AS icd_code", "_l_version AS icd_version",
            f"{strip_sql('_l_title')} AS long_title"]


def _prepared(split: DataFrame, feeds, tagged: bool) -> DataFrame:
    """Add every feed's working columns; with ``tagged``, only on that feed's lines."""
    def cols(table: dict) -> list[str]:
        out = []
        for feed in feeds:
            for name, expr in table[feed.name]:
                out.append(f"CASE WHEN source = '{feed.name}' THEN {expr} END AS {name}" if tagged
                           else f"{expr} AS {name}")
        return out
    return split.selectExpr("*", *cols(PREP)).selectExpr("*", *cols(DERIVED))


OUTPUT_COLUMNS = {
    PATIENTS.name: ["subject_id", "gender", "age", "dod"],
    DIAGNOSES.name: ["subject_id", "icd_code", "icd_version"],
    LOOKUP.name: ["icd_code", "icd_version", "long_title"],
}


def validate_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Every data line of ``feed`` with ``error`` (NULL when accepted) and its record fields.

    Record fields are only meaningful on accepted lines.
    """
    split = _prepared(_split(data_lines(lines, feed)), [feed], tagged=False)
    return split.selectExpr("file", "line_no", "line", "n_fields",
                            f"{first_failure_sql(RULES[feed.name]())} AS error", *_records(feed))


def accepted(validated: DataFrame, feed: Feed) -> DataFrame:
    return validated.where(F.col("error").isNull()).select("file", "line_no", *OUTPUT_COLUMNS[feed.name])


def rejected(validated: DataFrame, feed: Feed) -> DataFrame:
    """Dead-letter rows: ``source, file, line_no, error, record``."""
    return validated.where(F.col("error").isNotNull()).select(
        F.lit(feed.name).alias("source"), "file", "line_no", "error",
        dead_letter_record().alias("record"))


def validate_all(lines: DataFrame) -> DataFrame:
    """``source, file, line_no, line, error`` for every data line of the three feeds, one pass.

    Lines are tagged with their feed first and every feed's rules are one ``CASE`` per
    line, so the line table is scanned once.
    """
    split = _prepared(_split(tag_feeds(lines)), FEEDS, tagged=True)
    whens = " ".join(f"WHEN source = '{feed.name}' THEN {first_failure_sql(RULES[feed.name]())}"
                     for feed in FEEDS)
    return split.selectExpr("source", "file", "line_no", "line", f"CASE {whens} END AS error")


RECORD_COLUMNS = ["subject_id", "gender", "age", "dod", "icd_code", "icd_version", "long_title"]
"""Union of the three feeds' record columns; each feed fills its own and leaves the rest NULL."""


def validate_all_records(lines: DataFrame) -> DataFrame:
    """All three feeds validated in one pass, with an ``accepted`` flag and record columns.

    ``source, file, line_no, line, error, accepted`` plus :data:`RECORD_COLUMNS`, filled
    per feed.  One scan of the line table serves every feed.
    """
    return check_fields(_split(tag_feeds(lines)), ["source", "file", "line_no", "line"])


def check_fields(split: DataFrame, kept: list[str]) -> DataFrame:
    """The rules of each line's ``source`` applied to its ``fields``: ``kept, error``, :data:`RECORD_COLUMNS`, ``accepted``."""
    prepared = _prepared(split, FEEDS, tagged=True)
    whens = " ".join(f"WHEN source = '{feed.name}' THEN {first_failure_sql(RULES[feed.name]())}"
                     for feed in FEEDS)
    per_feed = {feed.name: {c.rsplit(" AS ", 1)[1]: c.rsplit(" AS ", 1)[0] for c in _records(feed)}
                for feed in FEEDS}
    records = []
    for col in RECORD_COLUMNS:
        cases = " ".join(f"WHEN source = '{name}' THEN {exprs[col]}"
                         for name, exprs in per_feed.items() if col in exprs)
        records.append(f"CASE {cases} END AS {col}")
    checked = prepared.selectExpr(*kept, f"CASE {whens} END AS error", *records)
    return checked.withColumn("accepted", F.col("error").isNull())


def _run_folder(out_dir: str, *names: str) -> str:
    """A new folder for the tables of one run, so results of earlier runs stay readable."""
    return posixpath.join(out_dir, *names, f"run-{uuid.uuid4().hex}")


def ingest_all(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Validate the three feeds in one pass; write dead letters; return accepted records by feed.

    The validated lines are written once to a new folder under ``out_dir/validated``, partitioned by feed
    and outcome, and read back with partition pruning: each feed's dead letters go to
    ``out_dir/dead_letters/<feed>`` (replaced on rerun, empty when none) and each feed's
    accepted records are returned with that feed's columns.
    """
    validated = _keep_line_of_rejects(validate_all_records(lines))
    staged = _run_folder(out_dir, "validated")
    validated.write.partitionBy("source", "accepted").parquet(staged)
    stored = spark.read.schema(validated.schema).parquet(staged)
    out = {}
    for feed in FEEDS:
        mine = stored.where(F.col("source") == feed.name)
        write_dead_letters(rejected(mine.where(~F.col("accepted")), feed),
                           posixpath.join(out_dir, "dead_letters", feed.name))
        out[feed.name] = accepted(mine.where(F.col("accepted")), feed)
    return out


# ---------------------------------------------------------------------------------------
# Jobs: validate, write the dead letters of a feed, return its accepted records.


def _keep_line_of_rejects(validated: DataFrame) -> DataFrame:
    """Stored validated lines keep the raw text only where a dead-letter record needs it."""
    return validated.withColumn("line", F.when(~F.col("accepted"), F.col("line")))


def ingest_feed(spark: SparkSession, lines: DataFrame, feed: Feed, out_dir: str) -> DataFrame:
    """Validate one feed, write its outcome once, and return the accepted records.

    The validated lines are written as one Parquet table partitioned by outcome under
    a new folder of ``out_dir/validated/<feed>`` and read back, so the dead-letter output and the
    accepted records come from a single validation pass and the lineage is cut.  The
    dead letters go to ``out_dir/dead_letters/<feed>`` as text, replaced on every run,
    empty when nothing was rejected.
    """
    validated = _keep_line_of_rejects(validate_feed(lines, feed).withColumn("accepted", F.col("error").isNull()))
    staged = _run_folder(out_dir, "validated", feed.name)
    validated.write.partitionBy("accepted").parquet(staged)
    stored = spark.read.schema(validated.schema).parquet(staged)
    # Filtering on the partition column prunes whole folders instead of reading them.
    write_dead_letters(rejected(stored.where(~F.col("accepted")), feed),
                       posixpath.join(out_dir, "dead_letters", feed.name))
    return accepted(stored.where(F.col("accepted")), feed)


def _run(spark: SparkSession, folder: str, feed: Feed, out_dir: str | None) -> DataFrame:
    lines = read_table(spark, folder, "csv_lines")
    out_dir = out_dir or work_dir(spark, "ingest", folder)
    return ingest_feed(spark, lines, feed, out_dir)


def ingest_patients(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Accepted patient records ``file, line_no, subject_id, gender, age, dod``."""
    return _run(spark, folder, PATIENTS, out_dir)


def ingest_diagnoses(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Accepted diagnosis records ``file, line_no, subject_id, icd_code, icd_version``."""
    return _run(spark, folder, DIAGNOSES, out_dir)


def ingest_icd_titles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Accepted dictionary entries ``file, line_no, icd_code, icd_version, long_title``."""
    return _run(spark, folder, LOOKUP, out_dir)


def dead_letters_frame(lines: DataFrame) -> DataFrame:
    """Dead-letter rows of all three feeds: ``source, file, line_no, error, record``."""
    checked = validate_all(lines).where(F.col("error").isNotNull())
    return checked.select("source", "file", "line_no", "error", dead_letter_record().alias("record"))


def dead_letters(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one dead-letter output per feed (replaced on rerun) and return all dead letters.

    The rejected rows are written once, partitioned by feed, and each feed's text output
    is produced from its partition, so an empty feed leaves an empty output.
    """
    lines = read_table(spark, folder, "csv_lines")
    out_dir = out_dir or work_dir(spark, "dead_letters", folder)
    rejects = dead_letters_frame(lines)
    staged = _run_folder(out_dir, "rejected")
    rejects.write.partitionBy("source").parquet(staged)
    stored = spark.read.schema(rejects.schema).parquet(staged)
    for feed in FEEDS:
        write_dead_letters(stored.where(F.col("source") == feed.name),
                           posixpath.join(out_dir, "dead_letters", feed.name))
    return stored.select("source", "file", "line_no", "error", "record")


def redriven(rejects: DataFrame) -> DataFrame:
    """Rejected lines checked again after white space around their fields is gone.

    ``rejects`` has ``source, file, line_no, line, error``.  The result has the first error as ``first_error``, the new
    one as ``error``, and the record columns of lines that pass now.
    """
    split = _split(rejects.withColumnRenamed("error", "first_error"))
    repaired = split.withColumn("fields", F.expr(f"transform(fields, f -> {strip_sql('f')})"))
    return check_fields(repaired, ["source", "file", "line_no", "line", "first_error"])


def redrive_dead_letters(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Repair and resubmit the rejected lines; one row per line that was rejected at first.

    ``out_dir/accepted/<feed>`` holds a feed's records, those of the first attempt apart from recovered ones
    (``attempt=1`` and ``attempt=2``).  Both are replaced on rerun, so no record is ever added twice.  Lines that fail again
    stay in ``out_dir/dead_letters/<feed>``, with their new error.
    """
    lines = read_table(spark, folder, "csv_lines")
    out_dir = out_dir or work_dir(spark, "redrive_dead_letters", folder)
    first = validate_all_records(lines).checkpoint(eager=True)
    rejects = first.where("NOT accepted").select("source", "file", "line_no", "line", "error")
    second = redriven(rejects).checkpoint(eager=True)
    for feed in FEEDS:
        for attempt, checked in enumerate((first, second), 1):
            accepted(checked.where(F.col("source") == feed.name), feed).write.mode("overwrite").parquet(
                posixpath.join(out_dir, "accepted", feed.name, f"attempt={attempt}"))
        write_dead_letters(rejected(second.where(F.col("source") == feed.name), feed),
                           posixpath.join(out_dir, "dead_letters", feed.name))
    return second.select("source", "file", "line_no", "first_error", F.col("error").alias("retry_error"),
                         F.col("accepted").alias("recovered"))


def validation_summary_frame(lines: DataFrame) -> DataFrame:
    """Lines per (source, error); ``error`` NULL counts the accepted lines."""
    return validate_all(lines).groupBy("source", "error").agg(F.count(F.lit(1)).alias("lines"))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return validation_summary_frame(read_table(spark, folder, "csv_lines"))


def csv_fields_frame(lines: DataFrame) -> DataFrame:
    """Every data line of every file split into ``fields`` with ``n_fields``."""
    split = _split(data_lines(lines))
    return split.select("file", "line_no", F.col("n_fields").cast("int").alias("n_fields"), "fields")


def csv_fields(spark: SparkSession, folder: str) -> DataFrame:
    return csv_fields_frame(read_table(spark, folder, "csv_lines"))


MISSING_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "None", "null", "nan"]
"""Field texts read as missing when a feed is loaded as a typed table."""


def typed_patients_frame(lines: DataFrame) -> DataFrame:
    """The patient feed as a typed table by column position, missing tokens as NULL.

    Blank lines are left out; missing trailing fields are NULL and extra fields dropped.
    Numbers must be an optional sign and ASCII digits once surrounding white space is
    removed, dates a valid ``YYYY-MM-DD``; anything else is NULL.  Text stays unstripped.
    """
    split = _split(data_lines(lines, PATIENTS).where(F.col("line") != ""))

    def raw(i: int):
        v = F.try_element_at(F.col("fields"), F.lit(i))
        return F.when(~v.isin(*MISSING_TOKENS), v)

    def number(i: int, dtype: str):
        s = strip_ws(raw(i))
        return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast(dtype))

    date_text = raw(6)
    dod = F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(date_text, "yyyy-MM-dd"))
    return split.select(
        "file", "line_no", number(1, "long").alias("subject_id"), raw(2).alias("gender"),
        number(3, "int").alias("anchor_age"), number(4, "int").alias("anchor_year"),
        raw(5).alias("anchor_year_group"), dod.alias("dod"))


def typed_patients_scan(spark: SparkSession, folder: str) -> DataFrame:
    return typed_patients_frame(read_table(spark, folder, "csv_lines"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the line table registered as ``csv_lines``.


def duck_validated_sql() -> str:
    """DuckDB ``WITH`` clause ending in ``v``: every data line validated, with its record columns."""
    f = duck_field
    source = " ".join(f"WHEN starts_with(file, '{feed.prefix}') THEN '{feed.name}'" for feed in FEEDS)
    age = duck_strip(f(3))
    digits = duck_int_digits("age_s")
    gender = f"upper({duck_strip(f(2))})"
    return f"""
    WITH l AS (SELECT file, line_no, line, CASE {source} END AS source FROM csv_lines WHERE line_no > 1),
    s AS (SELECT *, {duck_split_sql('line')} AS fields FROM l WHERE source IS NOT NULL),
    p AS (SELECT *, len(fields) AS n_fields, {gender} AS gender_s, {age} AS age_s FROM s),
    q AS (SELECT *, {digits} AS age_digits FROM p),
    v AS (SELECT source, file, line_no, line, n_fields,
      CASE
        WHEN source = 'patients' THEN CASE
          WHEN n_fields < 6 THEN 'Expected 6 columns, got ' || n_fields
          WHEN NOT {duck_is_digits(f(1))} THEN 'Invalid subject_id'
          WHEN gender_s NOT IN ('M', 'F') THEN 'Invalid gender: ' || gender_s
          WHEN NOT {duck_int_ok('age_s')} THEN 'invalid literal for int() with base 10: ' || {duck_literal(f(3))}
          WHEN NOT {duck_digits_in_range('age_digits', 0, 120)} THEN 'Invalid age: ' || age_digits END
        WHEN source = 'diagnoses' THEN CASE
          WHEN n_fields < 5 THEN 'Expected 5 columns, got ' || n_fields
          WHEN NOT {duck_is_digits(f(1))} THEN 'Invalid subject_id'
          WHEN {f(4)} = '' THEN 'Missing icd_code'
          WHEN {f(5)} NOT IN ('9', '10') THEN 'Invalid icd_version: ' || {f(5)} END
        ELSE CASE
          WHEN n_fields < 3 THEN 'Expected 3 columns, got ' || n_fields
          WHEN {f(1)} = '' THEN 'Missing icd_code'
          WHEN {f(2)} NOT IN ('9', '10') THEN 'Invalid icd_version: ' || {f(2)}
          WHEN {f(3)} = '' THEN 'Missing long_title' END
      END AS error,
      CASE WHEN source IN ('patients', 'diagnoses') THEN {f(1)} END AS subject_id,
      CASE WHEN source = 'patients' THEN gender_s END AS gender,
      CASE WHEN source = 'patients' THEN TRY_CAST(age_digits AS INTEGER) END AS age,
      CASE WHEN source = 'patients' THEN nullif({duck_strip(f(6))}, '') END AS dod,
      CASE WHEN source = 'diagnoses' THEN {duck_strip(f(4))} WHEN source = 'lookup' THEN {duck_strip(f(1))} END
        AS icd_code,
      CASE WHEN source = 'diagnoses' THEN {f(5)} WHEN source = 'lookup' THEN {f(2)} END AS icd_version,
      CASE WHEN source = 'lookup' THEN {duck_strip(f(3))} END AS long_title
    FROM q)
    """


_DUCK_VALIDATED = duck_validated_sql()

VALIDATION_SUMMARY_SQL = _DUCK_VALIDATED + """
SELECT source, error, count(*) AS lines FROM v GROUP BY source, error
"""

DEAD_LETTERS_SQL = _DUCK_VALIDATED + """
SELECT source, file, line_no, error, 'Error: ' || error || ' | Line: ' || line AS record
FROM v WHERE error IS NOT NULL
"""

INGEST_PATIENTS_SQL = _DUCK_VALIDATED + """
SELECT file, line_no, subject_id, gender, age, dod FROM v WHERE source = 'patients' AND error IS NULL
"""

INGEST_DIAGNOSES_SQL = _DUCK_VALIDATED + """
SELECT file, line_no, subject_id, icd_code, icd_version FROM v WHERE source = 'diagnoses' AND error IS NULL
"""

INGEST_ICD_TITLES_SQL = _DUCK_VALIDATED + """
SELECT file, line_no, icd_code, icd_version, long_title FROM v WHERE source = 'lookup' AND error IS NULL
"""


def _duck_csv_fields_sql() -> str:
    return f"""
    WITH s AS (SELECT file, line_no, {duck_split_sql('line')} AS fields FROM csv_lines WHERE line_no > 1)
    SELECT file, line_no, CAST(len(fields) AS INTEGER) AS n_fields, fields FROM s
    """


CSV_FIELDS_SQL = _duck_csv_fields_sql()


def _duck_typed_patients_sql() -> str:
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)

    def raw(i: int) -> str:
        return f"CASE WHEN fields[{i}] IN ({tokens}) THEN NULL ELSE fields[{i}] END"

    def number(i: int, dtype: str) -> str:
        s = duck_strip(raw(i))
        return f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS {dtype}) END"

    dod = raw(6)
    return f"""
    WITH s AS (SELECT file, line_no, {duck_split_sql('line')} AS fields FROM csv_lines
               WHERE line_no > 1 AND starts_with(file, '{PATIENTS.prefix}') AND line <> '')
    SELECT file, line_no, {number(1, 'BIGINT')} AS subject_id, {raw(2)} AS gender,
           {number(3, 'INTEGER')} AS anchor_age, {number(4, 'INTEGER')} AS anchor_year,
           {raw(5)} AS anchor_year_group,
           CASE WHEN regexp_matches({dod}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({dod} AS DATE) END AS dod
    FROM s
    """


TYPED_PATIENTS_SCAN_SQL = _duck_typed_patients_sql()
