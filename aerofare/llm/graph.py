"""Links between rows: connected components, and links found among bounded tiles of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.session import checkpoint_root


def kept(df: DataFrame) -> DataFrame:
    """The frame, computed once and stored in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def only_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi", most: int = 1_000_000) -> DataFrame:
    """Rows whose ``id`` is among ``ids`` (or isn't, with ``left_anti``).

    Up to ``most`` ids are counted and broadcast, which spares wide rows a shuffle; more are joined.
    """
    ids = kept(ids.select("id").distinct())
    return rows.join(F.broadcast(ids) if ids.count() <= most else ids, "id", how)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row (node, root) for every node of an edge.

    ``root`` is the smallest node of the component. Each round points every node at its smallest
    neighbour, follows that pointer once more and contracts the edges, until none are left. That is
    enough for the compact groups that copies form. From the second round on pointers are doubled
    until they end, so that long chains, as successive versions of a text form them, take a few
    rounds too. Null ends are ignored; no edges give an empty result.
    """
    edges = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct())
    steps = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
            "node", F.least("node", "b").alias("root"))
        moving = True
        while moving:
            far = near.select(F.col("node").alias("root"), F.col("root").alias("top"))
            near = kept(near.join(far, "root", "left").select(
                "node", F.coalesce("top", "root").alias("root"), (F.col("top") < F.col("root")).alias("moved")))
            moving = bool(steps) and not near.where("moved").isEmpty()
        near = near.drop("moved")
        steps.append(near)
        for end in ("a", "b"):
            edges = edges.join(near.withColumnRenamed("node", end), end).drop(end)
            edges = edges.withColumnRenamed("root", end)
        edges = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a <> b").distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[-1]
    for near in reversed(steps[:-1]):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = near.join(later, "root", "left").select(
            "node", F.coalesce("top", "root").alias("root"))
    return roots


def tiled(rows: DataFrame, group: str, size: Column, row_id: str, block: int) -> DataFrame:
    """Give each group's rows to tiles of about two blocks, so that any two rows meet in a tile.

    ``size`` is the group's number of rows. A group of up to ``block`` rows is one tile. A larger
    one is cut into blocks by a hash of the row id, and there is a tile for every two blocks.
    Adds the tile's key ``tile``.
    """
    blocks = F.ceil(size / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64(row_id), blocks).cast("int")
    other = F.when(blocks == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), blocks - 1), lambda j: j != own))
    return rows.select("*", own.alias("_own"), F.explode(other).alias("_other")).withColumn(
        "tile", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    ).drop("_own", "_other")


def lowest_labels(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through a symmetric boolean matrix of links."""
    labels = ids.copy()
    top = np.iinfo(np.int64).max
    while True:
        lower = np.minimum(labels, np.where(linked, labels[None, :], top).min(axis=1))
        if (lower == labels).all():
            return labels
        labels = lower


def shared_counts(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For every two sets, the number of members they share.

    ``tokens`` holds the sets' members one after the other, ``sizes`` their number per set. The
    0/1 membership matrix is built and multiplied a strip of distinct members at a time.
    """
    rows = np.repeat(np.arange(len(sizes)), sizes)
    _, member, times = np.unique(tokens, return_inverse=True, return_counts=True)
    several = times[member] > 1
    rows, member = rows[several], np.unique(member[several], return_inverse=True)[1]
    order = np.argsort(member, kind="stable")
    rows, member = rows[order], member[order]
    shared, width = np.zeros((len(sizes), len(sizes)), np.float32), 4096
    for first in range(0, int(member[-1]) + 1 if len(member) else 0, width):
        a, b = np.searchsorted(member, (first, first + width))
        strip = np.zeros((len(sizes), width), np.float32)
        strip[rows[a:b], member[a:b] - first] = 1
        shared += strip @ strip.T
    np.fill_diagonal(shared, sizes)
    return shared


def tile_links(rows: DataFrame, test: Callable[[np.ndarray, dict[str, np.ndarray]], np.ndarray],
               numbers: list[str]) -> DataFrame:
    """Links among the rows of each ``tile``, as a spanning forest: edges (a, b).

    ``rows`` has tile, id, tokens (a set as array of bigint) and the ``numbers`` columns. ``test``
    gets the matrix of shared members and the number columns, and returns the matrix of links.
    Only one edge a row and tile is returned, never all pairs.
    """
    names = ["tile", "id", "tokens", *numbers]
    found = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def forest(tile: pa.Table) -> pa.RecordBatch | None:
        ids = tile["id"].to_numpy()
        tokens = tile["tokens"].combine_chunks()
        sizes = np.diff(tokens.offsets.to_numpy())
        linked = test(shared_counts(tokens.flatten().to_numpy(), sizes),
                      {c: tile[c].to_numpy() for c in numbers})
        roots = lowest_labels(linked, ids)
        moved = roots != ids
        return pa.record_batch([pa.array(ids[moved]), pa.array(roots[moved])], schema=found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = table["tile"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1)]
            for a, b in zip(cuts, cuts[1:]):
                yield forest(table.slice(a, b - a))
            rest = table.slice(cuts[-1])
        if rest is not None and rest.num_rows:
            yield forest(rest)

    return (rows.select(names).repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "a long, b long"))


def group_links(rows: DataFrame, sets: Callable[[DataFrame], DataFrame],
                test: Callable[[np.ndarray, dict[str, np.ndarray]], np.ndarray],
                numbers: list[str], block: int) -> DataFrame:
    """Edges (a, b) that connect, in each group, what a comparison of all its pairs would connect.

    ``rows`` has group, size (the group's rows), id and the ``numbers`` columns; ``sets`` adds the
    ``tokens`` to rows with an id. ``test`` is that of :func:`tile_links`.

    First every row meets one block of its group. In a group of near copies that connects nearly
    all, and pairs that are connected already need no comparison. What remains outside the group's
    largest component then meets all its rows. So the rows sent grow in proportion to a group of
    near copies, and with the square only of what isn't similar to the rest.
    """
    number = lambda of, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), of).cast("int")
    blocks_of = lambda size: F.ceil(F.col(size) / F.lit(block)).cast("int")
    rows = rows.withColumn("_blocks", blocks_of("size")).withColumn("_own", number(F.col("_blocks"), 0))
    met = F.when((F.col("_blocks") > 1) & (F.col("_own") == 0),
                 F.sequence(F.lit(1), F.col("_blocks") - 1)).otherwise(F.array("_own"))
    tiles = rows.select("group", "id", *numbers, F.explode(met).alias("_met")).withColumn(
        "tile", F.xxhash64("group", "_met"))
    first = tile_links(sets(tiles), test, numbers)
    large = rows.where("_blocks > 2")
    if large.isEmpty():
        return first

    roots = components(first)
    open_rows = kept(large.where("_own > 0").join(roots.withColumnRenamed("node", "id"), "id", "left")
                     .select("group", "id", *numbers, F.coalesce("root", "id").alias("root")))
    parts = open_rows.groupBy("group", "root").agg(F.count(F.lit(1)).alias("n"))
    rest = parts.groupBy("group").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n")).select(
        "group", F.col("main")["root"].alias("main"), F.col("main")["n"].alias("inside"),
        (F.col("n") - F.col("main")["n"]).alias("outside")).where("outside > 0")
    edges = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    open_rows = kept(open_rows.join(rest, "group"))
    if open_rows.isEmpty():
        return edges

    outside, inside = open_rows.where("root <> main"), open_rows.where("root = main")
    columns = ["id", *numbers, "tile"]

    def against(part: DataFrame, own: str, other: str, key: list[str]) -> DataFrame:
        """Each row once for every block of the other part; ``key`` orders the two block numbers."""
        return part.select("*", number(blocks_of(own), 1).alias("_own"), F.explode(
            F.sequence(F.lit(0), blocks_of(other) - 1)).alias("_met")).withColumn(
            "tile", F.xxhash64("group", F.lit("both"), *key)).select(columns)

    tiles = against(outside, "outside", "inside", ["_own", "_met"]).unionByName(
        against(inside, "inside", "outside", ["_met", "_own"])).unionByName(
        tiled(outside.where(blocks_of("outside") > 1), "group", F.col("outside"), "id", block).select(columns))
    return edges.unionByName(tile_links(sets(tiles), test, numbers))
