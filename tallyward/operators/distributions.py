"""The statistics behind distribution charts, as DataFrames.

Every operator first reduces its input to counts per distinct value (a map-side combined
aggregate), so the later steps work on distinct values, not rows.  Global bounds such as
min, max and standard deviation are single aggregate rows; they are fetched as scalars
and inlined as literals, the way a side input is used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.aggregates import moments_and_counts
from tallyward.operators.quantiles import quantiles_from_counts, stored_value_counts


def _scalars(df: DataFrame) -> dict:
    """The single row of a one-row result as a dict; an empty dict when it has no row."""
    row = df.first()
    return row.asDict() if row is not None else {}


def histogram(df: DataFrame, col: str, bins: int = 15) -> DataFrame:
    """Equal-width bins from min to max: ``bin, bin_start, bin_end, n``, empty bins included.

    Edge ``e_b = lo + b * (hi - lo) / bins``; bin ``b`` holds ``e_(b-1) <= v < e_b`` and the
    last bin also holds the maximum.  A constant column uses ``lo - 0.5 .. hi + 0.5``.
    No rows when there are no values.
    """
    spark = df.sparkSession
    moments, vc = moments_and_counts(df, [], col)
    bounds = _scalars(moments.select(F.col("min").alias("lo"), F.col("max").alias("hi")))
    if bounds.get("lo") is None:
        return spark.createDataFrame([], "bin int, bin_start double, bin_end double, n long")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    span = F.lit(hi - lo)

    def edge(b: Column) -> Column:
        return F.lit(lo) + b.cast("double") * span / F.lit(float(bins))

    v = F.col("_qv")
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / span * F.lit(float(bins))) + 1,
                               F.lit(1)), F.lit(bins)).cast("int")
    # The guess can be one off where rounding puts a value next to an edge; settle it with
    # the edges themselves so bins follow the edge definition exactly.
    settled = (F.when((guess > 1) & (v < edge(guess - 1)), guess - 1)
               .when((guess < bins) & (v >= edge(guess)), guess + 1)
               .otherwise(guess))
    counts = vc.groupBy(settled.alias("bin")).agg(F.sum("_qc").alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", edge(F.col("bin") - 1).alias("bin_start"), edge(F.col("bin")).alias("bin_end"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max (Scott's bandwidth).

    ``h = s * n^(-1/5)`` with ``s`` the sample standard deviation.  Each distinct value
    emits its weighted contribution to every grid point and one aggregate sums them, so
    the cost is distinct values x points, spread over all tasks.  No rows when fewer than
    two values or zero variance.
    """
    spark = df.sparkSession
    moments, vc = moments_and_counts(df, [], col)
    s = _scalars(moments.select("n", F.col("min").alias("lo"), F.col("max").alias("hi"), "std"))
    n, std = s.get("n") or 0, s.get("std")
    if n < 2 or std is None or std == 0 or math.isnan(std):
        return spark.createDataFrame([], "point int, x double, density double")
    h = std * n ** (-1.0 / 5.0)
    lo, hi = float(s["lo"]), float(s["hi"])
    norm = 1.0 / (n * h)
    x = F.lit(lo) + (F.col("point") - 1).cast("double") * F.lit(hi - lo) / F.lit(float(points - 1))
    contributions = vc.select(
        F.col("_qc"), F.col("_qv"),
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    z = (x - F.col("_qv")) / F.lit(h)
    kernel = F.exp(-(z * z) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
    sums = contributions.groupBy("point").agg(F.sum(F.col("_qc") * kernel).alias("_k"))
    return sums.select(F.col("point").cast("int").alias("point"), x.alias("x"),
                       (F.col("_k") * F.lit(norm)).alias("density"))


def scatter_points(df: DataFrame, x: str, y: str, hue: str) -> DataFrame:
    """Distinct (x, y, hue) points with their multiplicity ``n``; rows missing x or y drop."""
    return (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(x, y, hue).agg(F.count(F.lit(1)).alias("n")))


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles, whiskers and outlier count per group (1.5 x IQR rule).

    Whiskers are the most extreme observed values within the fences; values beyond them
    are outliers.  Groups without values give no row.
    """
    vc = stored_value_counts(df, keys, value)
    qs = quantiles_from_counts(vc, keys, [0.25, 0.5, 0.75]).select(
        *keys, "n", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"))
    fenced = qs.withColumn("_iqr", F.col("q3") - F.col("q1")) \
        .withColumn("_lf", F.col("q1") - F.lit(1.5) * F.col("_iqr")) \
        .withColumn("_uf", F.col("q3") + F.lit(1.5) * F.col("_iqr"))
    v = F.col("_qv")
    tails = vc.join(fenced.select(*keys, "_lf", "_uf"), keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < F.col("_lf")) | (v > F.col("_uf")), F.col("_qc"))),
                   F.lit(0)).cast("long").alias("outliers"),
    )
    return fenced.join(tails, keys).select(
        *keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


MAX_LETTER_DEPTH = 60
"""Deepest letter-value level computed; ``floor(log2 n) - 3`` stays below it for any long n."""


def letter_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Letter-value summary per group: ``level, n, lower, upper, median, outliers``.

    Depth ``k = max(floor(log2 n) - 3, 1)``; level ``i`` spans quantiles ``2^-(i+1)`` to
    ``1 - 2^-(i+1)``.  Outliers lie beyond the deepest level's bounds.
    """
    vc = stored_value_counts(df, keys, value)
    tails = [2.0 ** -(i + 1) for i in range(1, MAX_LETTER_DEPTH + 1)]
    probs = [0.5] + tails + [1.0 - t for t in tails]
    qs = quantiles_from_counts(vc, keys, probs)
    # floor(log2 n) exactly, from the bit length of n
    depth = F.greatest(F.length(F.bin(F.col("n"))) - 1 - 3, F.lit(1)).cast("int")
    q = F.col("quantiles")
    levels = qs.select(
        *keys, "n", depth.alias("_k"), q[0].alias("median"),
        F.posexplode(F.transform(
            F.sequence(F.lit(1), F.lit(MAX_LETTER_DEPTH)),
            lambda i: F.struct(F.element_at(q, i + 1).alias("lower"),
                               F.element_at(q, i + 1 + MAX_LETTER_DEPTH).alias("upper")))
        ).alias("_pos", "_lv"),
    ).where(F.col("_pos") < F.col("_k")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("level"), "n",
        F.col("_lv.lower").alias("lower"), F.col("_lv.upper").alias("upper"), "median", "_k")
    deepest = levels.where(F.col("level") == F.col("_k")).select(
        *keys, F.col("lower").alias("_lo"), F.col("upper").alias("_hi"))
    v = F.col("_qv")
    out = vc.join(deepest, keys).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_qc"))),
                   F.lit(0)).cast("long").alias("outliers"))
    return levels.join(out, keys, "left").select(
        *keys, "level", "n", "lower", "upper", "median",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"))


def sigma_stats(df: DataFrame, keys: list[str], value: str, k: float = 3.0,
                prepared: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Per group: n, mean, sample std, min, max, the ``mean +- k*std`` fences and outliers.

    Values strictly beyond the fences are outliers; with a single value (no std) there
    are none.  Groups without values give no row.  Moments and value counts come from one
    pass (:func:`~tallyward.operators.aggregates.moments_and_counts`); pass ``prepared``
    to reuse that result.  Outliers are counted over distinct values joined to their
    group's fences (one row per group on the small side).
    """
    moments, counts = prepared if prepared is not None else moments_and_counts(df, keys, value)
    fences = moments.where(F.col("n") > 0).select(
        "*", (F.col("mean") - F.lit(k) * F.col("std")).alias("lower"),
        (F.col("mean") + F.lit(k) * F.col("std")).alias("upper"))
    x = F.col("_qv")
    counted = counts.join(fences.select(*keys, "lower", "upper"), keys).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when((x < F.col("lower")) | (x > F.col("upper")), F.col("_qc"))),
                   F.lit(0)).cast("long").alias("outliers"))
    return fences.join(counted, keys, "left").select(
        *keys, "n", "mean", "std", "min", "max", "lower", "upper",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"))


def pooled_sigma_outliers(df: DataFrame, value: str, k: float = 3.0) -> DataFrame:
    """``n, mean, std, lower, upper, outliers`` over the whole input; no row when it is empty.

    The pooled statistics are one aggregate row, fetched as scalars; the outlier count is a
    second pass with the fences as literals, so nothing is joined on a constant key.
    """
    v = F.col(value).cast("double")
    clean = df.select(F.when(~F.isnan(v), v).alias("_sv")).where(F.col("_sv").isNotNull())
    s = _scalars(clean.agg(F.count(F.lit(1)).alias("n"), F.avg("_sv").alias("mean"),
                           F.stddev_samp("_sv").alias("std")))
    schema = "n long, mean double, std double, lower double, upper double, outliers long"
    if not s.get("n"):
        return df.sparkSession.createDataFrame([], schema)
    std = s["std"]
    if std is None or math.isnan(std):
        return df.sparkSession.createDataFrame([(s["n"], s["mean"], None, None, None, 0)], schema)
    lower, upper = s["mean"] - k * std, s["mean"] + k * std
    x = F.col("_sv")
    return clean.agg(F.count_if((x < F.lit(lower)) | (x > F.lit(upper))).alias("outliers")).select(
        F.lit(s["n"]).cast("long").alias("n"), F.lit(s["mean"]).alias("mean"), F.lit(std).alias("std"),
        F.lit(lower).alias("lower"), F.lit(upper).alias("upper"), F.col("outliers").cast("long"))


def correlation_groups(df: DataFrame, x: str, y: str, groups: dict[str, Column]) -> DataFrame:
    """Sample Pearson correlation of ``x`` and ``y`` for named row subsets, in one pass.

    ``groups`` maps a name to a boolean condition; every group gets a row, with ``n = 0``
    and NULL correlation when it is empty.  The coefficient is NULL when ``n < 2`` or a
    variance is zero.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    aggs = []
    for i, cond in enumerate(groups.values()):
        sel = both & F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(sel).alias(f"_n{i}"))
        one_x, one_y = (F.when(sel, F.col(c).cast("double")) for c in (x, y))
        varies = (F.min(one_x) < F.max(one_x)) & (F.min(one_y) < F.max(one_y))
        # Spark's corr divides by the deviations, and fails on zero in ANSI mode.
        spread = F.try_divide(F.covar_pop(one_x, one_y), F.stddev_pop(one_x) * F.stddev_pop(one_y))
        aggs.append(F.when(varies, spread).alias(f"_r{i}"))
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(name).alias("group_name"), F.col(f"_n{i}").cast("long").alias("n"),
                 F.col(f"_r{i}").alias("pearson"))
        for i, name in enumerate(groups)
    ])
    return one.select(F.inline(entries))
