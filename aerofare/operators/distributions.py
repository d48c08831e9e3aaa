"""Distribution statistics returned as small tables: histograms, densities, box plots, intervals.

These are the numbers behind the project's charts. Each is computed where the data lives:
per-group partial aggregates, kernel sums pre-aggregated over repeated values, and only tables
whose size is fixed by a parameter (bins, grid points) or by the number of groups travel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofare.operators.ordering import exact_quantiles, quantiles_of_counts
from aerofare.session import checkpoint_root

SQRT_2PI = math.sqrt(2.0 * math.pi)


def _bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``x`` over [lo, hi]: [edge_i-1, edge_i), the last bin closed.

    The estimate from division is corrected against the exact edges lo + i*w, so a value is
    placed by the same comparisons that define the bin. A constant range puts every value in bin 1.
    """
    w = (hi - lo) / bins
    est = F.floor((x - lo) / w).cast("int") + 1
    est = F.least(F.greatest(est, F.lit(1)), F.lit(bins))
    lower_edge = lo + (est - 1) * w
    upper_edge = lo + est * w
    fixed = (
        F.when(x < lower_edge, est - 1)
        .when((x >= upper_edge) & (est < bins), est + 1)
        .otherwise(est)
    )
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))


def auto_bins(df: DataFrame, col: str) -> int:
    """Bin count from the narrower of the Sturges and Freedman-Diaconis widths.

    Sturges' width is range / (log2(n) + 1); Freedman-Diaconis' is 2 IQR n^(-1/3). With no spread
    in the middle half (IQR 0) Sturges alone decides. Only the four statistics reach the driver.
    """
    x = F.col(col).cast("double")
    s = df.filter(F.col(col).isNotNull()).agg(
        F.count(x).alias("n"), F.min(x).alias("a"), F.max(x).alias("b")).first()
    if not s.n or s.a == s.b:
        return 1
    span = s.b - s.a
    widths = [span / (math.log2(s.n) + 1)]
    q1, q3 = exact_quantiles(df, col, [0.25, 0.75]).first().quantiles
    iqr = q3 - q1
    if iqr > 0:
        widths.append(2 * iqr * s.n ** (-1 / 3))
    return max(1, math.ceil(span / min(widths)))


def histogram(df: DataFrame, col: str, bins: int | str = 50) -> DataFrame:
    """Equal-width counts over the data range with empty bins kept.

    Bin i covers [a + (i-1)w, a + iw) with w = (b - a)/bins; the last bin also holds b. If a = b,
    bin 1 holds every value and all edges equal a. ``bins="auto"`` picks the count with
    ``auto_bins``.
    """
    spark = df.sparkSession
    if bins == "auto":
        bins = auto_bins(df, col)
    x = F.col(col)
    values = df.filter(x.isNotNull()).select(x.cast("double").alias("v"))
    rng = values.agg(F.min("v").alias("a"), F.max("v").alias("b"))
    a, b = rng.select("a").scalar(), rng.select("b").scalar()
    counts = values.groupBy(_bin_index(F.col("v"), a, b, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"))
    w = (b - a) / bins
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.select(
        "bin",
        (a + (F.col("bin") - 1) * w).alias("lo"),
        (a + F.col("bin") * w).alias("hi"),
    )
    return (
        grid.join(counts, "bin", "left")
        .select("bin", "lo", "hi", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
        .filter(a.isNotNull())
    )


def _kernel_sum(grid_point: Column, value: Column, weight: Column, h: Column) -> Column:
    return weight * F.exp(-F.pow(grid_point - value, 2) / (2 * h * h))


def _binned(counts: DataFrame, lo: Column, hi: Column, bins: int, keys: Sequence[str] = ()) -> DataFrame:
    """Values ``v`` with counts ``c``, moved to ``bins`` + 1 even points from ``lo`` to ``hi``.

    A value is shared between its two neighbours by nearness (linear binning), which leaves the sum and
    the mean as they are.
    """
    at = (F.col("v") - lo) / (hi - lo) * bins
    low = F.least(F.floor(at), F.lit(bins - 1))
    shares = F.array(F.struct(low.alias("j"), (F.col("c") * (low + 1 - at)).alias("c")),
                     F.struct((low + 1).alias("j"), (F.col("c") * (at - low)).alias("c")))
    return counts.select(*keys, F.inline(shares)).groupBy(*keys, "j").agg(F.sum("c").alias("c"))


def density_curve(df: DataFrame, col: str, points: int = 200, bins: int | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points over [min, max], Scott's bandwidth.

    h = s * n^(-1/5). Repeated values are counted first, so the kernel is evaluated once per
    distinct value and grid point; the explode and the per-point sum run in the same stage and
    only ``points`` partial sums per task are shuffled. Empty if n < 2 or s = 0.

    With ``bins`` the values are first moved to that many even steps d, so that the work after the count
    no longer grows with the distinct values. That changes a density by at most d^2 / (8 sqrt(2 pi) h^3).
    """
    x = F.col(col).cast("double")
    values = df.filter(F.col(col).isNotNull()).select(x.alias("v"))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                       F.min("v").alias("a"), F.max("v").alias("b"))
    n, s = stats.select("n").scalar(), stats.select("s").scalar()
    a, b = stats.select("a").scalar(), stats.select("b").scalar()
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    distinct = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    if bins:
        distinct = _binned(distinct.filter(a < b), a, b, bins).withColumn("v", a + F.col("j") * (b - a) / bins)
    grid = distinct.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    gx = a + F.col("k") * (b - a) / (points - 1)
    sums = grid.groupBy("k").agg(F.sum(_kernel_sum(gx, F.col("v"), F.col("c"), h)).alias("_s"))
    return sums.select(
        F.col("k").cast("int").alias("point_index"),
        (a + F.col("k") * (b - a) / (points - 1)).alias("x"),
        (F.col("_s") / (n * h * SQRT_2PI)).alias("density"),
    ).filter((n >= 2) & (s > 0))


def grouped_density(df: DataFrame, col: str, by: str, points: int = 100,
                    extend: float = 2.0, bins: int | None = None) -> DataFrame:
    """One density curve per group, on a grid extended ``extend`` bandwidths past the data.

    ``bins`` works as in ``density_curve``, with steps over each group's grid.

    Groups with fewer than two values or zero spread have no rows. Per-group statistics are one
    row per group; they are joined to the (group, value) counts, never to the rows themselves.
    """
    x = F.col(col).cast("double")
    values = df.filter(F.col(col).isNotNull() & F.col(by).isNotNull()).select(
        F.col(by).alias("g"), x.alias("v"))
    stats = (
        values.groupBy("g")
        .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
             F.min("v").alias("a"), F.max("v").alias("b"))
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("lo", F.col("a") - extend * F.col("h"))
        .withColumn("hi", F.col("b") + extend * F.col("h"))
    )
    distinct = values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    if bins:
        distinct = _binned(distinct.join(stats, "g"), F.col("lo"), F.col("hi"), bins, ["g", "lo", "hi"]).select(
            "g", (F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / bins).alias("v"), "c")
    joined = distinct.join(stats, "g").select(
        "g", "v", "c", "n", "h", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    gx = F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1)
    sums = joined.groupBy("g", "k", "n", "h", "lo", "hi").agg(
        F.sum(_kernel_sum(gx, F.col("v"), F.col("c"), F.col("h"))).alias("_s"))
    return sums.select(
        F.col("g").alias(by),
        F.col("k").cast("int").alias("point_index"),
        (F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"),
        (F.col("_s") / (F.col("n") * F.col("h") * SQRT_2PI)).alias("density"),
    )


def stack_groupings(df: DataFrame, groupings: Sequence[str], value: str,
                    include_all: bool = False) -> DataFrame:
    """Long (grouping, group_value, value) rows: one per row and grouping with a non-null key.

    Keys become text; flags read '0'/'1', doubles keep their decimal point ('1.0').
    """
    entries = []
    if include_all:
        entries.append(F.struct(F.lit("all").alias("grouping"), F.lit("all").alias("group_value")))
    for g in groupings:
        entries.append(F.struct(F.lit(g).alias("grouping"),
                                F.col(g).cast("string").alias("group_value")))
    return (
        df.select(F.col(value).cast("double").alias("_v"), F.explode(F.array(*entries)).alias("_g"))
        .select("_g.grouping", "_g.group_value", "_v")
        .filter(F.col("group_value").isNotNull() & F.col("_v").isNotNull())
    )


def box_stats(df: DataFrame, col: str, by: Sequence[str], include_all: bool = True,
              k: float = 1.5, accuracy: int | None = None) -> DataFrame:
    """Quartiles, whiskers at the most extreme data values inside the fences, and outliers.

    Quartiles are exact (interpolated) unless ``accuracy`` asks for the mergeable sketch.
    """
    keys, shares = ["grouping", "group_value"], [0.25, 0.5, 0.75]
    long = stack_groupings(df, by, col, include_all)
    counts = _level_counts(long)
    if accuracy:
        quart = long.groupBy(*keys).agg(F.percentile_approx("_v", shares, accuracy).alias("quantiles"))
    else:
        quart = quantiles_of_counts(counts, "_v", "_n", shares, keys)
    quart = quart.select(*keys, *(F.col("quantiles")[i].alias(n) for i, n in enumerate(["q1", "median", "q3"])))
    quart = quart.withColumn("_lo", F.col("q1") - k * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    v = F.col("_v")
    outside = (v < F.col("_lo")) | (v > F.col("_hi"))
    whiskers = counts.join(quart, keys).groupBy(*keys, "q1", "median", "q3").agg(
        F.sum("_n").alias("rows"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.sum(F.when(outside, F.col("_n")).otherwise(0)).alias("outliers"),
    )
    return whiskers.select(*keys, "rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def _level_counts(long: DataFrame) -> DataFrame:
    """Rows per level and distinct value of a stacked frame, stored: several statistics read them."""
    checkpoint_root(long.sparkSession)
    return long.groupBy("grouping", "group_value", "_v").agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)


def level_stats(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Rows, mean, median and sample spread of a whole-number column, per level of each of ``by``.

    All columns share one pass over ``df``: rows are first counted per level and distinct value, and
    every statistic is taken from these counts. One more row, ('all', 'all'), covers all rows. The
    spread is NULL for a single row. Rows with a NULL level are left out of that column's levels.
    """
    keys = ["grouping", "group_value"]
    counts = _level_counts(stack_groupings(df, by, col, include_all=True))
    medians = quantiles_of_counts(counts, "_v", "_n", [0.5], keys)
    # Whole numbers add up exactly in decimals, so equal values have a spread of exactly 0.
    exact = "decimal(38,0)"
    n, v = F.col("_n").cast(exact), F.col("_v").cast(exact)
    sums = counts.groupBy(*keys).agg(
        F.sum("_n").alias("rows"), F.sum(n * v).cast(exact).alias("_s"), F.sum(n * v * v).cast(exact).alias("_q"))
    rows = F.col("rows").cast("double")
    apart = (F.col("_q") * F.col("rows").cast(exact) - F.col("_s") * F.col("_s")).cast("double")
    spread = F.when(rows > 1, F.sqrt(apart / rows / (rows - 1)))
    return sums.join(medians, keys).select(
        *keys, "rows", (F.col("_s").cast("double") / rows).alias("mean"),
        F.col("quantiles")[0].alias("median"), spread.alias("std"))


def mean_with_interval(df: DataFrame, col: str, by: Sequence[str], z: float = 1.96) -> DataFrame:
    """Mean and normal 95% interval mean +/- z*s/sqrt(n) per grouping value; NULL if n < 2."""
    long = stack_groupings(df, by, col)
    agg = long.groupBy("grouping", "group_value").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("_s"))
    half = z * F.col("_s") / F.sqrt(F.col("rows"))
    ok = F.col("rows") >= 2
    return agg.select("grouping", "group_value", "rows", "mean",
                      F.when(ok, F.col("mean") - half).alias("lo"),
                      F.when(ok, F.col("mean") + half).alias("hi"))


def _resampling_weights(replicates: int):
    """A column function: one Poisson(count) draw per replicate, fixed by the row's key."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def weights(key: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng(int(k) % (1 << 64)).poisson(c, replicates)
                          for k, c in zip(key, count)])

    return weights


def bootstrap_interval(df: DataFrame, col: str, by: Sequence[str], replicates: int = 200,
                       seed: int = 42, level: float = 0.95) -> DataFrame:
    """Percentile bootstrap interval of the mean per grouping value (Poisson bootstrap).

    In the Poisson bootstrap every row gets an independent Poisson(1) weight per replicate; the
    c rows sharing a value in a group therefore carry a Poisson(c) weight together. The rows are
    first counted per (group, value), which collapses repeated fares, and each distinct value
    draws its Poisson(c) weights from a generator seeded with a hash of (seed, group, value). So
    the work grows with distinct values times replicates, not rows times replicates, and results
    do not depend on partitioning. The weights are summed per replicate before the shuffle. The
    interval is the (1-level)/2 and (1+level)/2 quantiles of the replicate means.
    """
    long = stack_groupings(df, by, col)
    keys = ["grouping", "group_value"]
    counts = long.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    drawn = counts.withColumn(
        "_ws", _resampling_weights(replicates)(F.xxhash64(F.lit(seed), *keys, "_v"), F.col("_c")))
    weights = drawn.select(*keys, "_v", F.posexplode("_ws").alias("_b", "_w"))
    sums = weights.groupBy(*keys, "_b").agg(
        F.sum(F.col("_w") * F.col("_v")).alias("_sx"), F.sum("_w").alias("_sw"))
    means = sums.filter(F.col("_sw") > 0).select(*keys, (F.col("_sx") / F.col("_sw")).alias("_m"))
    lo_q, hi_q = (1 - level) / 2, (1 + level) / 2
    interval = means.groupBy(*keys).agg(
        F.percentile("_m", F.array(F.lit(lo_q), F.lit(hi_q))).alias("_q"))
    point = counts.groupBy(*keys).agg(
        F.sum("_c").alias("rows"), (F.sum(F.col("_c") * F.col("_v")) / F.sum("_c")).alias("mean"))
    return point.join(interval, keys, "left").select(
        *keys, "rows", "mean", F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with residual spread and slope standard error."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(xc.alias("x"),
                                                                        yc.alias("y"))
    agg = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_syy("y", "x").alias("_syy"),
        F.regr_sxy("y", "x").alias("_sxy"),
    )
    ssr = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    ok = (F.col("n") >= 3) & F.col("slope").isNotNull()
    resid = F.when(ok, F.sqrt(ssr / (F.col("n") - 2)))
    return agg.select("n", "slope", "intercept", resid.alias("residual_std"),
                      F.when(ok, resid / F.sqrt(F.col("_sxx"))).alias("slope_se"))


def scatter_bins(df: DataFrame, x: str, y: str, by: str, bins: int = 50) -> DataFrame:
    """Counts of (x, y) cells on a bins x bins grid over the overall ranges, split by ``by``."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(by).isNotNull()).select(
        F.col(by), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    rng = rows.agg(F.min("_x").alias("ax"), F.max("_x").alias("bx"), F.min("_y").alias("ay"),
                   F.max("_y").alias("by_"))
    ax, bx = rng.select("ax").scalar(), rng.select("bx").scalar()
    ay, by_ = rng.select("ay").scalar(), rng.select("by_").scalar()
    return rows.groupBy(
        F.col(by),
        _bin_index(F.col("_x"), ax, bx, bins).alias("x_bin"),
        _bin_index(F.col("_y"), ay, by_, bins).alias("y_bin"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def approx_quantiles(df: DataFrame, col: str, by: str, probs: Sequence[float] = (0.25, 0.5, 0.75),
                     names: Sequence[str] = ("p25", "p50", "p75"),
                     accuracy: int = 10000) -> DataFrame:
    """Per-group quantiles from a mergeable sketch with rank error about n/accuracy.

    The sketch is built map-side and merged, so memory per group stays bounded however many rows
    a group holds; the row count is exact.
    """
    x = F.col(col)
    agg = df.filter(F.col(by).isNotNull() & x.isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(x, list(probs), accuracy).alias("_q"))
    return agg.select(by, "rows", *[F.col("_q")[i].cast("double").alias(n)
                                    for i, n in enumerate(names)])
