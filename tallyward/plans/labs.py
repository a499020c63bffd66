"""Lab-result queries: test names, numeric coercion, per-test distributions and outliers.

Results are joined to the lab dictionary by ``itemid``.  Where only counts per test are
needed, results are counted per ``itemid`` first (map-side combined, so the one test that
holds a tenth of all rows costs one partial row per task) and the join then moves one row
per test.  Quantiles use the distributed exact operator, which splits a hot test's values
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.text import to_number
from tallyward.operators.distributions import (
    MAX_LETTER_DEPTH, letter_values, pooled_sigma_outliers, sigma_stats,
)
from tallyward.operators.joins import enrich, keep_top
from tallyward.operators.aggregates import moments_and_counts
from tallyward.operators.quantiles import quantiles_from_counts, stored_value_counts
from tallyward.sources.tables import read_table

POTASSIUM_PATTERN = "potassium"
"""Test-name fragment of the pooled outlier check, matched ignoring case."""


def labs_with_labels_frame(labs: DataFrame, items: DataFrame) -> DataFrame:
    """Every result with its test's label, fluid and category (NULL when unknown)."""
    return enrich(labs.select("labevent_id", "subject_id", "itemid", "valuenum"),
                  items.select("itemid", "label", "fluid", "category"), ["itemid"]).select(
        "labevent_id", "subject_id", "itemid", "valuenum", "label", "fluid", "category")


def _numeric(labs: DataFrame) -> DataFrame:
    v = F.col("valuenum")
    return labs.where(v.isNotNull() & ~F.isnan(v))


def top_lab_labels_frame(labs: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` labels with most numeric results (ties by label), with ``rank``.

    Items sharing a label merge: results are counted per item, joined to labels and
    summed per label.
    """
    per_item = _numeric(labs).groupBy("itemid").agg(F.count(F.lit(1)).alias("_n"))
    labelled = per_item.join(items.where(F.col("label").isNotNull()).select("itemid", "label"), "itemid")
    per_label = labelled.groupBy("label").agg(F.sum("_n").cast("long").alias("results"))
    order = [F.col("results").desc(), F.col("label").asc()]
    top = per_label.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "label", "results")


def top_lab_rows_frame(labs: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """Numeric results whose label is one of the ``k`` most frequent labels."""
    top = top_lab_labels_frame(labs, items, k)
    top_items = keep_top(items.select("itemid", "label"), top, "label")
    return _numeric(labs).join(top_items, "itemid").select("labevent_id", "itemid", "label", "valuenum")


def lab_top_letter_values_frame(labs: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    rows = top_lab_rows_frame(labs, items, k)
    return letter_values(rows, ["label"], "valuenum").select(
        "label", "level", "n", "lower", "upper", "median", "outliers")


def potassium_outliers_frame(labs: DataFrame, items: DataFrame,
                             pattern: str = POTASSIUM_PATTERN) -> DataFrame:
    """Pooled three-sigma outliers over numeric results of every test whose label matches."""
    matching = items.where(F.col("label").rlike("(?iu)" + pattern)).select("itemid")
    rows = _numeric(labs).join(matching, "itemid", "left_semi")
    return pooled_sigma_outliers(rows, "valuenum").select(
        F.col("n").alias("records"), "mean", "std", "lower", "upper", "outliers")


def lab_numeric_values_frame(labs: DataFrame) -> DataFrame:
    return labs.select("labevent_id", "value", to_number(F.col("value")).alias("value_number"))


def lab_item_stats_frame(labs: DataFrame) -> DataFrame:
    """Per test: n, mean, std, min, exact quartiles, max and three-sigma outliers.

    One pass over the results gives moments and value counts; the stored counts serve
    both the quartiles and the outlier count.
    """
    numeric = _numeric(labs).select("itemid", "valuenum")
    moments, counts = moments_and_counts(numeric, ["itemid"], "valuenum")
    sig = sigma_stats(numeric, ["itemid"], "valuenum", prepared=(moments, counts))
    qs = quantiles_from_counts(counts, ["itemid"], [0.25, 0.5, 0.75]).select(
        "itemid", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"))
    return sig.join(qs, "itemid").select(
        "itemid", "n", "mean", "std", "min", "q1", "median", "q3", "max", "outliers")


def lab_label_stats_frame(labs: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`lab_item_stats_frame` per test name: items sharing a label are pooled.

    Results are labelled through the dictionary first (results whose test has no label
    are left out); statistics and outliers are then computed per exact label text.
    """
    labelled = _numeric(labs).select("itemid", "valuenum").join(
        items.where(F.col("label").isNotNull()).select("itemid", "label"), "itemid")
    moments, counts = moments_and_counts(labelled, ["label"], "valuenum")
    sig = sigma_stats(labelled, ["label"], "valuenum", prepared=(moments, counts))
    qs = quantiles_from_counts(counts, ["label"], [0.25, 0.5, 0.75]).select(
        "label", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"))
    return sig.join(qs, "label").select(
        "label", "n", "mean", "std", "min", "q1", "median", "q3", "max", "outliers")


def approx_lab_quantiles_frame(labs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles per test from a mergeable sketch; rank error at most ``n / accuracy``."""
    return _numeric(labs).groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("valuenum", [0.25, 0.5, 0.75], accuracy).alias("_q")).select(
        "itemid", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


# ---------------------------------------------------------------------------------------
# Queries over a folder of tables.


def _labs(spark, folder):
    return read_table(spark, folder, "labevents")


def _items(spark, folder):
    return read_table(spark, folder, "d_labitems")


def labs_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labs_with_labels_frame(_labs(spark, folder), _items(spark, folder))


def top_lab_labels(spark: SparkSession, folder: str) -> DataFrame:
    return top_lab_labels_frame(_labs(spark, folder), _items(spark, folder))


def top_lab_rows(spark: SparkSession, folder: str) -> DataFrame:
    return top_lab_rows_frame(_labs(spark, folder), _items(spark, folder))


def lab_top_letter_values(spark: SparkSession, folder: str) -> DataFrame:
    return lab_top_letter_values_frame(_labs(spark, folder), _items(spark, folder))


def potassium_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return potassium_outliers_frame(_labs(spark, folder), _items(spark, folder))


def lab_numeric_values(spark: SparkSession, folder: str) -> DataFrame:
    return lab_numeric_values_frame(_labs(spark, folder))


def lab_item_stats(spark: SparkSession, folder: str) -> DataFrame:
    return lab_item_stats_frame(_labs(spark, folder))


def lab_label_stats(spark: SparkSession, folder: str) -> DataFrame:
    return lab_label_stats_frame(_labs(spark, folder), _items(spark, folder))


def approx_lab_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_lab_quantiles_frame(_labs(spark, folder))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered under their own names.

LABS_WITH_LABELS_SQL = """
SELECT l.labevent_id, l.subject_id, l.itemid, l.valuenum, d.label, d.fluid, d.category
FROM labevents l LEFT JOIN d_labitems d ON l.itemid = d.itemid
"""

TOP_LAB_LABELS_SQL = f"""
WITH c AS (SELECT label, count(*) AS results FROM ({LABS_WITH_LABELS_SQL}) x
           WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND label IS NOT NULL GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY results DESC, label ASC) AS INTEGER) AS rank, label, results
FROM c ORDER BY rank LIMIT 5
"""

TOP_LAB_ROWS_SQL = f"""
SELECT labevent_id, itemid, label, valuenum FROM ({LABS_WITH_LABELS_SQL}) x
WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND label IN (SELECT label FROM ({TOP_LAB_LABELS_SQL}) t)
"""

POTASSIUM_OUTLIERS_SQL = f"""
WITH r AS (SELECT valuenum AS v FROM ({LABS_WITH_LABELS_SQL}) x
           WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND regexp_matches(label, '(?i)potassium')),
s AS (SELECT count(*) AS records, avg(v) AS mean, stddev_samp(v) AS std FROM r),
b AS (SELECT *, mean - 3 * std AS lower, mean + 3 * std AS upper FROM s WHERE records > 0)
SELECT records, mean, std, lower, upper,
       (SELECT count(*) FROM r WHERE r.v < b.lower OR r.v > b.upper) AS outliers
FROM b
"""

LAB_NUMERIC_VALUES_SQL = r"""
SELECT labevent_id, value,
       CASE WHEN regexp_matches(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END
         AS value_number
FROM labevents
"""

LAB_ITEM_STATS_SQL = """
WITH v AS (SELECT itemid, valuenum AS v FROM labevents WHERE valuenum IS NOT NULL AND NOT isnan(valuenum)),
s AS (SELECT itemid, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
             max(v) AS max FROM v GROUP BY itemid)
SELECT s.itemid, s.n, s.mean, s.std, s.min, s.q1, s.median, s.q3, s.max,
       count(*) FILTER (WHERE v.v < s.mean - 3 * s.std OR v.v > s.mean + 3 * s.std) AS outliers
FROM s JOIN v ON v.itemid = s.itemid
GROUP BY s.itemid, s.n, s.mean, s.std, s.min, s.q1, s.median, s.q3, s.max
"""


def lab_turnaround_frame(labs: DataFrame) -> DataFrame:
    """Per test: how long results take from draw (``charttime``) to storage (``storetime``).

    ``results`` counts rows, ``timed`` those with both times.  Turnaround is in minutes
    (microsecond precision); median and 90th percentile are exact, over timed results.
    ``stored_before_drawn`` counts negative turnarounds, ``stored_after_1_day`` those above
    24 hours, ``missing_storetime`` rows without a store time.  Re-delivered rows count each
    time, as they occupy the feed each time.
    """
    minutes = (F.expr("timestampdiff(MICROSECOND, charttime, storetime)").cast("double")
               / F.lit(60.0 * 1e6))
    timed = labs.select("itemid", minutes.alias("minutes"), F.col("storetime").isNull().alias("_nostore"))
    stats = timed.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("results"), F.count("minutes").alias("timed"),
        F.avg("minutes").alias("mean_minutes"),
        F.count_if(F.col("minutes") < 0).alias("stored_before_drawn"),
        F.count_if(F.col("minutes") > 24 * 60).alias("stored_after_1_day"),
        F.count_if("_nostore").alias("missing_storetime"))
    qs = quantiles_from_counts(stored_value_counts(timed, ["itemid"], "minutes"), ["itemid"], [0.5, 0.9]).select(
        "itemid", F.col("quantiles")[0].alias("median_minutes"), F.col("quantiles")[1].alias("p90_minutes"))
    return stats.join(qs, "itemid", "left").select(
        "itemid", "results", "timed", "mean_minutes", "median_minutes", "p90_minutes",
        "stored_before_drawn", "stored_after_1_day", "missing_storetime")


def lab_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    return lab_turnaround_frame(_labs(spark, folder))


LAB_LABEL_STATS_SQL = """
WITH v AS (SELECT d.label, l.valuenum AS v FROM labevents l JOIN d_labitems d ON l.itemid = d.itemid
           WHERE l.valuenum IS NOT NULL AND NOT isnan(l.valuenum) AND d.label IS NOT NULL),
s AS (SELECT label, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
             max(v) AS max FROM v GROUP BY label)
SELECT s.label, s.n, s.mean, s.std, s.min, s.q1, s.median, s.q3, s.max,
       count(*) FILTER (WHERE v.v < s.mean - 3 * s.std OR v.v > s.mean + 3 * s.std) AS outliers
FROM s JOIN v ON v.label = s.label
GROUP BY s.label, s.n, s.mean, s.std, s.min, s.q1, s.median, s.q3, s.max
"""

LAB_TURNAROUND_SQL = """
WITH t AS (SELECT itemid, storetime IS NULL AS nostore,
                  CAST(epoch_us(storetime) - epoch_us(charttime) AS DOUBLE) / (60.0 * 1e6) AS minutes
           FROM labevents)
SELECT itemid, count(*) AS results, count(minutes) AS timed, avg(minutes) AS mean_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes,
       count(*) FILTER (WHERE minutes < 0) AS stored_before_drawn,
       count(*) FILTER (WHERE minutes > 1440) AS stored_after_1_day,
       count(*) FILTER (WHERE nostore) AS missing_storetime
FROM t GROUP BY itemid
"""


def _duck_letter_values_sql() -> str:
    tails = [2.0 ** -(i + 1) for i in range(1, MAX_LETTER_DEPTH + 1)]
    probs = [0.5] + tails + [1.0 - t for t in tails]
    plist = "[" + ", ".join(repr(p) for p in probs) + "]"
    return f"""
    WITH r AS ({TOP_LAB_ROWS_SQL}),
    q AS (SELECT label, count(*) AS n, quantile_cont(valuenum, {plist}) AS qs FROM r GROUP BY label),
    k AS (SELECT *, greatest(CAST(floor(log2(n)) AS INTEGER) - 3, 1) AS depth FROM q),
    lv AS (SELECT label, n, depth, qs, unnest(range(1, depth + 1)) AS level FROM k),
    b AS (SELECT label, CAST(level AS INTEGER) AS level, n, qs[level + 1] AS lower,
                 qs[level + 1 + {MAX_LETTER_DEPTH}] AS upper, qs[1] AS median, depth FROM lv),
    deepest AS (SELECT label, lower AS lo, upper AS hi FROM b WHERE level = depth),
    o AS (SELECT r.label, count(*) FILTER (WHERE r.valuenum < d.lo OR r.valuenum > d.hi) AS outliers
          FROM r JOIN deepest d ON r.label = d.label GROUP BY r.label)
    SELECT b.label, b.level, b.n, b.lower, b.upper, b.median, o.outliers
    FROM b JOIN o ON b.label = o.label
    """


LAB_TOP_LETTER_VALUES_SQL = _duck_letter_values_sql()
