"""General grouped-statistics operators that answer the fare questions.

Every question over prepared fares is one call to one of these: ``grouped_stats`` (grouped
aggregates with an optional rank and key limit), ``pivot_mean`` (a wide table of means) and
``correlation_matrix`` (pairwise Pearson correlations). Aggregations are partial-then-final hash
aggregates, so a key holding a large share of the rows is combined map-side before the shuffle.
Ranks are numbered over the aggregated groups, whose count is bounded by the number of distinct
keys (airlines, cities, hours), never by the number of fares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stat_column(stat: str, value: str, accuracy: int | None = None) -> Column:
    """An aggregate expression by name: rows, mean, median, std, min, max, p25, p75, sum."""
    x = F.col(value)
    if stat == "rows":
        return F.count(F.lit(1))
    if stat == "count":
        return F.count(x)
    if stat == "mean":
        return F.avg(x)
    if stat == "std":
        return F.stddev_samp(x)
    if stat == "min":
        return F.min(x).cast("double")
    if stat == "max":
        return F.max(x).cast("double")
    if stat == "sum":
        return F.sum(x)
    q = {"median": 0.5, "p25": 0.25, "p50": 0.5, "p75": 0.75}.get(stat)
    if q is not None:
        if accuracy:
            return F.percentile_approx(x, q, accuracy).cast("double")
        return F.percentile(x, F.lit(q))
    raise ValueError(f"unknown statistic {stat!r}")


def grouped_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "Price",
    stats: Sequence[str] = ("rows", "mean"),
    rank_by: str | None = None,
    descending: bool = True,
    limit_keys: int | None = None,
    accuracy: int | None = None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Aggregate ``value`` per group of ``keys`` (rows with a NULL key are left out).

    ``rank_by`` adds a ``rank`` column numbering groups by that statistic (descending by default,
    NULLs last), ties broken by the keys ascending. ``limit_keys`` keeps only the groups with the
    smallest keys, as a top-k over the aggregated groups.
    """
    names = names or {}
    filtered = df
    for k in keys:
        filtered = filtered.filter(F.col(k).isNotNull())
    out = filtered.groupBy(*keys).agg(
        *[stat_column(s, value, accuracy).alias(names.get(s, s)) for s in stats]
    )
    if limit_keys is not None:
        out = out.orderBy(*[F.col(k).asc() for k in keys]).limit(limit_keys)
    if rank_by is not None:
        col = F.col(names.get(rank_by, rank_by))
        order = [col.desc_nulls_last() if descending else col.asc_nulls_last()]
        order += [F.col(k).asc() for k in keys]
        out = out.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return out


def pivot_mean(
    df: DataFrame,
    index: str,
    column: str,
    values: Sequence,
    names: Sequence[str],
    value: str = "Price",
    limit_index: int | None = None,
) -> DataFrame:
    """Wide table of the mean of ``value`` by ``index`` x ``column``; empty cells are NULL.

    The pivot values are given up front, so Spark does not run a separate job to find them.
    ``limit_index`` keeps the rows of the smallest index values.
    """
    filtered = df.filter(F.col(index).isNotNull() & F.col(column).isNotNull())
    wide = filtered.groupBy(index).pivot(column, list(values)).agg(F.avg(value))
    wide = wide.select(
        index, *[F.col(f"`{v}`").cast("double").alias(n) for v, n in zip(values, names)]
    )
    if limit_index is not None:
        wide = wide.orderBy(F.col(index).asc()).limit(limit_index)
    return wide


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols``, over the rows where both are non-null.

    r is the sample covariance over the product of sample standard deviations, computed with
    ``try_divide`` so a constant variable gives NULL instead of a division error. One aggregate
    pass computes every pair; the one-row result is then reshaped into (var_a, var_b, r).
    """
    aggs = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            r = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
            aggs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), r.alias("r")))
    return df.agg(F.array(*aggs).alias("_m")).select(F.inline("_m"))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: the number of complete (x, y) pairs and their Pearson correlation."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xa = F.when(both, F.col(x).cast("double"))
    yb = F.when(both, F.col(y).cast("double"))
    return df.agg(
        F.count_if(both).alias("pairs"),
        F.try_divide(F.covar_samp(xa, yb), F.stddev_samp(xa) * F.stddev_samp(yb)).alias("r"),
    )


def most_frequent(df: DataFrame, col: str) -> DataFrame:
    """One row: the most frequent non-null value of ``col`` and its rows; ties to the smallest."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    best = counts.agg(F.min_by(F.struct(col, "rows"), F.struct(-F.col("rows"), F.col(col))).alias("b"))
    return best.select(F.col("b")[col].alias(col), F.col("b.rows").alias("rows"))
