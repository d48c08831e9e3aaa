"""Shards along a Hilbert curve through several metadata columns.

Each column is cut into classes of about equal numbers of rows. The classes of a row are its place
in a grid, and the Hilbert curve visits the grid so that neighbours on the curve are neighbours in
every dimension. Rows in curve order, cut into runs, give files with narrow ranges in all columns,
which readers can skip whatever column a query filters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofare.operators.ordering import number_rows, running_total


def as_ordered(column: str, kind: T.DataType) -> Column:
    """A number in the order of the column's values; text and other types stay whole, as strings."""
    if isinstance(kind, (T.NumericType, T.BooleanType)):
        return F.col(column).cast("double")
    if isinstance(kind, (T.DateType, T.TimestampType)):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    return F.col(column).cast("string")


def text_cuts(texts: DataFrame, classes: int) -> list[str]:
    """Where classes of about equal numbers of rows begin among the sorted strings of ``_v``."""
    counts = texts.where("_v is not null").groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    counts = running_total(counts, ["_v"], "_n", "_upto")
    place = F.floor((F.col("_upto") - F.col("_n")) * classes / counts.agg(F.sum("_n")).scalar())
    return sorted((r.cut for r in counts.groupBy(place.alias("_class")).agg(F.min("_v").alias("cut")).collect()),
                  key=str.encode)[1:]


def hilbert_index(places: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid points, one row a point, below 2**bits each way.

    Skilling's transform: from the highest bit down, the lower bits of the axes are exchanged or
    inverted as the sub-cube is turned; a Gray code over all axes' bits then gives the index.
    """
    x = places.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            set_ = (x[axis] >> level) & 1 == 1
            swap = np.where(set_, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            index = (index << 1) | ((x[axis] >> level) & 1)
    return index


def curve_position(places: Sequence[Column], bits: int) -> Column:
    def index(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack([c.to_numpy(False) for c in columns], axis=1), bits))

    return F.arrow_udf(index, "long")(*places)


def _class_of(value: Column, cuts: Column) -> Column:
    """How many of the ascending ``cuts`` a value reaches."""
    return F.size(F.filter(cuts, lambda cut: value >= cut))


def hilbert_order(rows: DataFrame, dimensions: Sequence[str], bits: int = 8) -> DataFrame:
    """Add ``curve``: each row's position on the Hilbert curve through ``dimensions``.

    Class bounds are quantiles of the whole table, approximate ones for numbers, at most 2**bits - 1
    a dimension.
    Nulls share the first class. Up to 62 // bits dimensions fit.
    """
    if not dimensions or len(dimensions) * bits > 62:
        raise ValueError("give at least one dimension, and at most 62 // bits")
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    values = {c: as_ordered(c, kinds[c]) for c in dimensions}
    texts = {c for c in dimensions if dict(rows.select(values[c].alias("_v")).dtypes)["_v"] == "string"}
    numbers = [F.percentile_approx(values[c], steps, 10_000).alias(c) for c in values if c not in texts]
    bounds = rows.agg(*numbers).first().asDict() if numbers else {}
    places = []
    for name, value in values.items():
        if name in texts:
            cuts = F.array(*map(F.lit, text_cuts(rows.select(value.alias("_v")), 1 << bits))).cast("array<string>")
        else:
            cuts = F.lit(sorted(set(bounds[name] or [])) or [0.0]).cast("array<double>")
        places.append(F.coalesce(_class_of(value, cuts), F.lit(0)).cast("long"))
    return rows.withColumn("curve", curve_position(places, bits))


def curve_shards(rows: DataFrame, dimensions: Sequence[str], shards: int, ties: Sequence[str],
                 bits: int = 8) -> DataFrame:
    """Cut the rows in curve order into ``shards`` runs whose row counts differ by at most one.

    Adds ``curve``, ``shard`` (0 up) and ``slot`` (the row's place in its shard, 0 up), replacing
    columns of these names. ``ties`` orders rows of one grid cell and should make the order total.
    Rows are numbered by a distributed sort, so no cell or value has to fit into one task.
    """
    numbered = number_rows(hilbert_order(rows, dimensions, bits), ["curve", *ties], "_row")
    numbered = numbered.withColumn("_rows", numbered.agg(F.count(F.lit(1))).scalar())
    first = F.expr(f"(shard * _rows + {shards - 1}) div {shards}")
    return (numbered.withColumn("shard", F.expr(f"cast((_row * {shards}) div _rows as int)"))
            .withColumn("slot", F.col("_row") - first).drop("_row", "_rows"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder a shard, each in curve order, as Parquet."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
