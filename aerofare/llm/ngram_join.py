"""Similarity self-join of texts on word shingles, by adaptive multi-match prefixes.

All shingles stand in one order, rare ones first. If two sets are similar, the fronts ("prefixes")
of their ordered lists must share members, and the longer the prefixes, the more of them:

* a set of n shingles can only reach similarity t with an overlap of at least ceil(t n), so its
  prefix of n - ceil(t n) + l members holds at least l shared ones;
* for two given sizes the overlap needed is higher still, and what lies behind the prefixes can
  supply no more than the longer of the two rests. The remainder has to be shared in front.

Each document picks its own l: it lengthens its prefix as long as the added lists of documents
cost less than the candidates that the stricter demand saves. Pairs that share enough are then
verified on their full sets. Documents with equal sets are joined as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.llm.graph import components, group_links, kept, only_ids
from aerofare.llm.shingles import distinct_shingles, shingle_hashes, text_slices

#: Shingles are counted in this many classes of hashes: a table of fixed size.
CLASS_BITS = 17
#: The largest l: how many shared prefix members a document can ask for.
MOST_MATCHES = 8
#: What verifying a candidate costs, against reading one entry of a shingle's document list.
VERIFY_COST = 20.0
#: Longer document lists are compared in tiles instead of as rows of pairs.
LONG_LIST = 32
#: Rows in a block of a tile.
BLOCK = 256


def least_overlap(n: Column | np.ndarray, percent: int) -> Column | np.ndarray:
    """ceil(percent / 100 * n) in whole numbers."""
    total = n * percent + 99
    return F.floor(total / 100) if isinstance(n, Column) else total // 100


def class_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How often shingles of each hash class occur in the whole table."""
    shift = np.uint64(64 - CLASS_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << CLASS_BITS, np.int64)
        for batch in batches:
            for _, data, starts in text_slices(batch.column(0)):
                hashes, _ = shingle_hashes(data, starts, width)
                seen += np.bincount((hashes >> shift).astype(np.int64), minlength=len(seen))
        found = np.flatnonzero(seen)
        yield pa.record_batch({"class": pa.array(found), "times": pa.array(seen[found])})

    rows = (texts.select("text").mapInArrow(count, "class long, times long")
            .groupBy("class").agg(F.sum("times").alias("times")).toPandas())
    counts = np.zeros(1 << CLASS_BITS, np.int64)
    counts[rows["class"].to_numpy(np.int64)] = rows["times"].to_numpy(np.int64)
    return counts


def shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of (id, text): set size n, two set hashes s1 and s2, and the longest prefix."""
    counts = texts.sparkSession.sparkContext.broadcast(class_counts(texts, width))
    shift = np.uint64(64 - CLASS_BITS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = counts.value
        for batch in batches:
            n, s1, s2, prefixes = [], [], [], []
            for own in distinct_shingles(batch.column(1), width):
                rare_first = own[np.argsort(times[(own >> shift).astype(np.int64)], kind="stable")]
                n.append(len(own))
                s1.append(own.sum(dtype=np.uint64))
                s2.append(((own >> np.uint64(7)) * (own | np.uint64(1))).sum(dtype=np.uint64))
                keep = len(own) - least_overlap(np.int64(len(own)), percent) + MOST_MATCHES
                prefixes.append(rare_first[:keep] if len(own) else own)
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            members = np.concatenate(prefixes or [np.empty(0, np.uint64)]).view(np.int64)
            yield pa.record_batch({
                "id": batch.column(0), "n": pa.array(n, pa.int64()),
                "s1": pa.array(np.array(s1, np.uint64).view(np.int64)),
                "s2": pa.array(np.array(s2, np.uint64).view(np.int64)),
                "prefix": pa.ListArray.from_arrays(pa.array(ends), pa.array(members))})

    return texts.select("id", "text").mapInArrow(
        build, "id long, n long, s1 long, s2 long, prefix array<long>")


def full_sets(texts: DataFrame, width: int) -> DataFrame:
    """Per row of (id, text) its whole set as ``tokens``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(distinct_shingles(batch.column(1), width))
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            members = np.concatenate(sets or [np.empty(0, np.uint64)]).view(np.int64)
            yield pa.record_batch({"id": batch.column(0), "tokens": pa.ListArray.from_arrays(
                pa.array(ends), pa.array(members))})

    return texts.select("id", "text").mapInArrow(build, "id long, tokens array<long>")


def prefix_entries(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The prefix members that several of ``classes`` have, with their number ``f`` of classes.

    Most members occur once in the whole table. They are sorted out first, by counts of one half
    of the hash, so that only few rows are left to carry more than a member and an id.

    Each set's ``l`` is chosen here: the longer prefix costs the entries of the added lists, the
    demand for l shared members leaves at most 1/l of all entries as candidates.
    """
    base = F.col("n") - least_overlap(F.col("n"), percent)
    entries = sets.select("id", base.alias("base"), F.posexplode("prefix").alias("pos", "token")).select(
        "id", "token", F.shiftright("token", 32).cast("int").alias("half"),
        F.greatest(F.lit(1), F.col("pos") - F.col("base") + 1).cast("byte").alias("level"))
    repeated = entries.groupBy("half").agg(F.count(F.lit(1)).alias("f")).where("f > 1").select("half")
    entries = kept(entries.join(repeated, "half").drop("half").join(classes.select("id", "n"), "id"))
    several = entries.groupBy("token").agg(F.count(F.lit(1)).alias("f")).where("f > 1")
    entries = kept(entries.join(several, "token"))
    levels = range(1, MOST_MATCHES + 1)
    costs = entries.groupBy("id").agg(F.first("n").alias("n"), *(
        F.sum(F.when(F.col("level") <= k, F.col("f") - 1).otherwise(0)).alias(f"c{k}")
        for k in levels))
    price = F.array_min(F.array(*(F.struct(
        F.when(F.lit(k) <= F.greatest(F.lit(1), least_overlap(F.col("n"), percent)),
               F.col(f"c{k}") * (1 + VERIFY_COST / k)).otherwise(float("inf")).alias("cost"),
        F.lit(k).alias("l")) for k in levels)))
    chosen = costs.select("id", price["l"].alias("l"))
    return entries.join(chosen, "id").where("level <= l").select("token", "f", "id", "n", "l")


def missing_in_front(n_a, n_b, l_a, l_b, percent: int, highest, ceiling):
    """How many prefix members two sets of these sizes must share to be candidates."""
    needed = ceiling((n_a + n_b) * percent / (100.0 + percent) - 1e-9)
    return needed - highest(least_overlap(n_a, percent) - l_a, least_overlap(n_b, percent) - l_b)


def candidate_links(entries: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all pairs which share enough prefix members.

    Pairs met only in short lists are counted as rows. The members of long lists are compared in
    tiles, with all their prefix members at hand, and only a spanning forest leaves a tile.
    """
    short = entries.where(F.col("f") <= LONG_LIST).select("token", "id", "n", "l")
    other = short.select("token", *(F.col(c).alias(f"{c}_b") for c in ("id", "n", "l")))
    rows = (
        short.join(other, "token")
        .where((F.col("id") > F.col("id_b"))
               & (F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent))
        .groupBy(F.col("id").alias("a"), F.col("id_b").alias("b"))
        .agg(F.count(F.lit(1)).alias("shared"),
             *(F.first(c).alias(c) for c in ("n", "n_b", "l", "l_b")))
        .where(F.col("shared") >= missing_in_front(
            F.col("n"), F.col("n_b"), F.col("l"), F.col("l_b"), percent, F.greatest, F.ceil))
        .select("a", "b")
    )

    def enough(shared: np.ndarray, of: dict[str, np.ndarray]) -> np.ndarray:
        n, l = of["n"], of["l"]
        least = missing_in_front(n[:, None], n[None, :], l[:, None], l[None, :], percent,
                                 np.maximum, np.ceil)
        sizes_fit = np.minimum.outer(n, n) * 100 >= np.maximum.outer(n, n) * percent
        return (shared >= np.maximum(least, 1)) & sizes_fit

    long = entries.where(F.col("f") > LONG_LIST).select(
        F.col("token").alias("group"), F.col("f").alias("size"), "id", "n", "l")
    fronts = kept(entries.join(long.select("id").distinct(), "id", "left_semi").groupBy("id").agg(
        F.collect_list("token").alias("tokens")))
    return rows.unionByName(
        group_links(long, lambda tiles: tiles.join(fronts, "id"), enough, ["n", "l"], BLOCK))


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts whose word shingles reach a Jaccard similarity of ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles`` (size of its set of ``width``-word
    shingles) and ``component_id`` (the smallest id it reaches through links, itself included).
    A text of fewer words has its whole sequence as one shingle; null and empty texts have no
    shingles and link with nothing. Upper and lower case A-Z are equal. Rows with the same id
    count as one document; a row with a null id has itself as its group and gets a null
    ``component_id``. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = kept(shingle_sets(texts, width, percent))
    same = ["n", "s1", "s2"]
    classes = kept(sets.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("id")))
    entries = prefix_entries(sets, classes, percent)
    groups = components(candidate_links(entries, percent))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    members = groups.join(sizes, "root").select(F.col("root").alias("group"), "size", F.col("node").alias("id"))

    def with_sets(tiles: DataFrame) -> DataFrame:
        return tiles.join(full_sets(only_ids(texts, tiles), width), "id")

    def similar(shared: np.ndarray, _: dict[str, np.ndarray]) -> np.ndarray:
        n = shared.diagonal()
        return shared * 100 >= percent * (n[:, None] + n[None, :] - shared)

    links = components(group_links(members, with_sets, similar, [], BLOCK))
    roots = classes.join(links.withColumnRenamed("node", "id"), "id", "left").select(
        *same, F.coalesce("root", "id").alias("root"))
    return sets.select("id", *same).join(roots, same, "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"))
