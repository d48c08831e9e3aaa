"""Numbering rows in a sort order without gathering a group into one task.

A window such as ``row_number() OVER (PARTITION BY k ORDER BY t)`` sorts each key's rows in a
single task, so a key holding a large share of the table becomes one huge task. Here the whole
table is range-partitioned and sorted instead: the sort spreads every key, hot ones included,
over as many tasks as the data needs. Each row's position inside its sorted partition plus the
partition's offset (one row per partition) gives its global position; a key's numbers then
count from the position of its first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofare.session import checkpoint_root


def number_rows(df: DataFrame, order: Sequence[str] | str, name: str = "row_number") -> DataFrame:
    """Number rows 0, 1, 2, ... by ascending ``order`` (which should be a total order).

    The sorted, tagged frame is checkpointed so that every use sees identical partitions, even
    when a task is re-run after an executor is lost.
    """
    order = [order] if isinstance(order, str) else list(order)
    tagged = _sorted_parts(df, order, F.count(F.lit(1)))
    return tagged.withColumn(name, F.col("_offset") + F.col("_pos")).drop("_pid", "_pos", "_offset")


def running_total(df: DataFrame, order: Sequence[str], amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows up to and including each, by ascending ``order``.

    As in ``number_rows``, a task adds up its own sorted partition only.
    """
    tagged = _sorted_parts(df, order, F.sum(amount))
    within = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    return tagged.withColumn(name, F.col("_offset") + F.sum(amount).over(within)).drop(
        "_pid", "_pos", "_offset")


def _sorted_parts(df: DataFrame, order: Sequence[str], size: Column) -> DataFrame:
    """Sorted rows with partition ``_pid``, place in it ``_pos`` and the sizes before it ``_offset``."""
    row = F.monotonically_increasing_id()
    tagged = df.orderBy(*[F.col(c).asc() for c in order]).withColumn("_row", row).withColumns({
        "_pid": F.shiftright("_row", 33), "_pos": F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))})
    checkpoint_root(df.sparkSession)
    tagged = tagged.drop("_row").checkpoint(eager=True)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    offsets = tagged.groupBy("_pid").agg(size.alias("_size")).select(
        "_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_pid")


def exact_quantiles(df: DataFrame, col: str, shares: Sequence[float],
                    keys: Sequence[str] = ()) -> DataFrame:
    """Interpolated quantiles of the non-null values of ``col``, as the array ``quantiles``.

    One row, or one per group of ``keys`` (null keys are left out). Rows are counted per value; no
    task holds all distinct values.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(
        *keys, F.col(col).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return quantiles_of_counts(counts, "_v", "_n", shares, keys)


def quantiles_of_counts(counts: DataFrame, value: str, count: str, shares: Sequence[float],
                        keys: Sequence[str] = ()) -> DataFrame:
    """As ``exact_quantiles``, from distinct values per group and the number of rows that have each.

    The counts are added up in sorted order; the value at a rank is then the smallest one whose
    running count exceeds it.
    """
    keys = list(keys)
    rows = running_total(counts.select(*keys, F.col(value).cast("double").alias("_v"), F.col(count).alias("_n")),
                         [*keys, "_v"], "_n", "_upto")
    if keys:
        groups = rows.groupBy(*keys).agg(F.min(F.col("_upto") - F.col("_n")).alias("_start"),
                                         F.sum("_n").alias("_total"))
        rows = rows.join(groups, keys)
    else:
        rows = rows.withColumns({"_start": F.lit(0), "_total": rows.agg(F.sum("_n")).scalar()})
    found = []
    for share in shares:
        place = F.lit(float(share)) * (F.col("_total") - 1)
        value_at = lambda rank: F.min(F.when(F.col("_upto") - F.col("_start") > rank, F.col("_v")))
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        part = F.max(place - F.floor(place))
        found.append(F.when(low == high, low).otherwise((1 - part) * low + part * high))
    return rows.groupBy(*keys).agg(F.array(*found).alias("quantiles"))


def number_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                         name: str = "seq") -> DataFrame:
    """Number each group's rows 1, 2, ... by ``order`` (keys plus order must be a total order).

    The group's first global position is a per-group minimum (a partial-then-final aggregate);
    joining it back is a join on the group keys (null equals null), where adaptive execution splits
    a hot key.
    """
    keys, order = list(keys), list(order)
    numbered = number_rows(df, keys + order, "_g")
    starts = numbered.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min("_g").alias("_start"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return numbered.join(starts, same).withColumn(
        name, (F.col("_g") - F.col("_start") + 1).cast("int")).select(*df.columns, name)
