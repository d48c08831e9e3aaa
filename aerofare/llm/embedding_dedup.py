"""Near-duplicate embeddings by exact comparison of tiles in principal-component order.

Vectors are turned onto their principal components, which keeps all cosines and puts most of the
length in front. Two unit vectors are then compared a few dimensions at a time: what the rest can
still add is at most the product of the lengths of both rests, so nearly all pairs are out after
the first dimensions. Vectors are sorted by their first component and cut into blocks; blocks
further apart there than any two similar vectors can be aren't compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofare.llm.graph import components, kept
from aerofare.operators.ordering import number_rows

#: Vectors in a block, and rows of a block that are compared at a time.
BLOCK, STRIP = 4096, 512
#: What rounding may add or take away in the comparisons that only rule pairs out.
ROUNDING = 1e-4


def as_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled by the largest component first, so that nothing overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, length: int) -> np.ndarray:
    """The principal axes of all unit vectors, as columns, the most telling first."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            rows = unit(as_matrix(batch.column(0), length))
            total += rows.T @ rows
        yield pa.record_batch({"cell": pa.array(np.arange(length * length)), "value": pa.array(total.ravel())})

    cells = (vectors.select("vector").mapInArrow(products, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    matrix = np.zeros(length * length)
    matrix[cells["cell"].to_numpy(np.int64)] = cells["value"]
    return np.linalg.eigh(matrix.reshape(length, length))[1][:, ::-1]


def similar_in_strip(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> np.ndarray:
    """Which rows of unit matrices ``a`` and ``b`` have a cosine of at least ``least``."""
    length = a.shape[1]
    step = max(1, length // 4)
    x, y = a @ axes, b @ axes
    rest = lambda m, k: np.sqrt(np.maximum(1 - (m[:, :k] ** 2).sum(axis=1), 0))
    first = x[:, :step].astype(np.float32) @ y[:, :step].astype(np.float32).T
    reach = np.outer(rest(x, step).astype(np.float32), rest(y, step).astype(np.float32))
    i, j = np.nonzero(first + reach >= least - ROUNDING)
    total = first[i, j].astype(np.float64)
    for k in range(step, length, step):
        total += np.einsum("ij,ij->i", x[i, k:k + step], y[j, k:k + step])
        stay = total + rest(x, k + step)[i] * rest(y, k + step)[j] >= least - ROUNDING
        i, j, total = i[stay], j[stay], total[stay]
    near = np.einsum("ij,ij->i", a[i], b[j]) >= least
    linked = np.zeros((len(a), len(b)), bool)
    linked[i[near], j[near]] = True
    return linked


def tile_result(ids: np.ndarray, block: np.ndarray, vectors: np.ndarray, axes: np.ndarray,
                least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, links, smallest id reached in the tile) for the rows of a tile that have links.

    A tile holds one block, which is compared with itself, or two, which are compared.
    """
    left = np.flatnonzero(block == block.min())
    right = np.flatnonzero(block == block.max())
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(left), STRIP):
        rows = left[start:start + STRIP]
        linked = similar_in_strip(vectors[rows], vectors[right], axes, least)
        linked[rows[:, None] == right[None, :]] = False
        links[rows] += linked.sum(axis=1)
        if block.min() != block.max():
            links[right] += linked.sum(axis=0)
        for k in np.flatnonzero(linked.any(axis=1)):
            met = np.unique(label[np.append(right[linked[k]], rows[k])])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    some = links > 0
    return ids[some], links[some], smallest[label][some]


def compare_tiles(rows: DataFrame, length: int, axes: np.ndarray, least: float) -> DataFrame:
    """Compare the blocks of each tile; ``rows`` has tile, block, id and vector."""
    def result(tile: pa.Table) -> pa.RecordBatch:
        vectors = unit(as_matrix(tile["vector"].combine_chunks(), length))
        found = tile_result(tile["id"].to_numpy(), tile["block"].to_numpy(), vectors, axes, least)
        return pa.record_batch(dict(zip(("id", "links", "root"), map(pa.array, found))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if held and b > a and held[-1].column(0)[0].as_py() != keys[a]:
                    yield result(pa.Table.from_batches(held))
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield result(pa.Table.from_batches(held))

    return (rows.select("tile", "block", "id", "vector").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "id long, links long, root long"))


def links_of_length(vectors: DataFrame, length: int, least: float) -> DataFrame:
    """Links among vectors (id, vector) of one length: rows (id, links, root), several an id."""
    axes = principal_axes(vectors, length)

    @F.arrow_udf("double")
    def front(column: pa.Array) -> pa.Array:
        return pa.array(unit(as_matrix(column, length)) @ axes[:, 0])

    rows = number_rows(vectors.withColumn("front", front("vector")), ["front", "id"], "row")
    rows = kept(rows.withColumn("block", F.floor(F.col("row") / BLOCK)))
    ranges = rows.groupBy("block").agg(F.min("front").alias("low"), F.max("front").alias("high")
                                       ).orderBy("block").toPandas()
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + ROUNDING
    # Blocks are sorted, so a block's partners are neighbours: from the first to the last in reach.
    first = np.searchsorted(ranges["high"].to_numpy(), ranges["low"].to_numpy() - reach)
    last = np.searchsorted(ranges["low"].to_numpy(), ranges["high"].to_numpy() + reach, "right") - 1
    at = lambda bounds: F.element_at(F.lit([int(v) for v in bounds]), F.col("block").cast("int") + 1)
    tiles = rows.withColumn("other", F.explode(F.sequence(at(first), at(last)))).withColumn(
        "tile", F.least("block", "other") * len(ranges) + F.greatest("block", "other"))
    return compare_tiles(tiles, length, axes, least)


def near_vectors(embeddings: DataFrame, least: float = 0.95, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Groups of vectors with a cosine of at least ``least``, in double precision.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id it reaches through links, itself included) and ``kept``
    (whether that is its own). Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. Ids should be unique; rows
    that share one get the links of all of them. Other columns are ignored.
    """
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    sound = rows.where(
        "id is not null and size(vector) > 0 and not exists(vector, v -> v is null or isnan(v) or "
        "abs(v) = double('infinity')) and exists(vector, v -> v <> 0)")
    lengths = [r[0] for r in sound.select(F.size("vector")).distinct().collect()]
    found = None
    for length in lengths:
        part = links_of_length(sound.where(F.size("vector") == length), length, least)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    found = kept(found)
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return (
        rows.select("id").join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"),
                F.coalesce("root", "id").alias("component_id"),
                F.coalesce(F.coalesce("root", "id") == F.col("id"), F.lit(False)).alias("kept"))
    )
