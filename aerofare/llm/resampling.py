"""Draw documents that resemble a target corpus: importance resampling on hashed n-grams.

Words and word pairs fall into a fixed number of buckets. A bucket gains as much as it is more
frequent in the target than in the corpus (log ratio of smoothed shares, in thousandths). A
document's weight is the mean gain of its n-grams; with Gumbel noise added, the highest scores are a
draw without replacement in proportion to the exponential of the weights.

Most n-grams of a batch of texts repeat. They are interned in an open-addressed table: a slot is
found by the xxhash64 of the n-gram and taken only by equal bytes, so each distinct n-gram gets its
bucket once, and its occurrences look up their gain through the number of their slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerofare.llm.graph import kept
from aerofare.llm.shingles import text_slices, word_bounds
from aerofare.operators.ordering import number_rows

BUCKETS = 10_000
#: Bytes as words see them: A-Z as a-z, digits and all beyond ASCII as they are, others as spaces.
_CLEAN = np.frombuffer(bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)), np.uint8)


def ngrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and word pairs of texts laid end to end: (bytes, begins, ends, words per text).

    In the returned bytes one space parts two words, so that a pair is one span. The words come
    first, then the pairs, both in the order of the texts.
    """
    data = _CLEAN[data]
    begin, end, counts = word_bounds(data, starts)
    stays = data != 0x20
    gaps = end[end < len(data)]
    stays[gaps] = True
    place = np.cumsum(stays) - stays
    begin, end = place[begin], place[begin] + end - begin
    paired = np.ones(len(begin), bool)
    paired[np.cumsum(counts)[counts > 0] - 1] = False
    first = np.flatnonzero(paired)
    return (data[stays], np.concatenate([begin, begin[first]]),
            np.concatenate([end, end[first + 1]]), counts)


#: The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, with zeros after the end."""
    return np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))


def xxhash64(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """XXH64 (seed 0) of spans of a byte array, for all spans at once.

    Spans of 32 bytes or more, which are rare among n-grams, are left to the xxhash library.
    """
    size = end - begin
    eight = eights(data)
    h = _P5 + size.astype(np.uint64)
    for step in range(3):
        k = np.flatnonzero(size >= 8 * step + 8)
        lane = _turned(eight[begin[k] + 8 * step] * _P2, 31) * _P1
        h[k] = _turned(h[k] ^ lane, 27) * _P1 + _P4
    at = begin + size // 8 * 8
    k = np.flatnonzero(end - at >= 4)
    h[k] = _turned(h[k] ^ (eight[at[k]] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
    at[k] += 4
    for step in range(3):
        k = np.flatnonzero(end - at > step)
        h[k] = _turned(h[k] ^ (eight[at[k] + step] & np.uint64(0xFF)) * _P5, 11) * _P1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    for k in np.flatnonzero(size >= 32).tolist():
        h[k] = xxh64_intdigest(data[begin[k]:end[k]])
    return h


def equal_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether spans ``a`` hold the same bytes as spans ``b``."""
    eight = eights(data)
    left = end[a] - begin[a]
    same = left == end[b] - begin[b]
    k = np.flatnonzero(same & (a != b))
    a, b, left = begin[a[k]], begin[b[k]], left[k]
    while len(k):
        # The last step compares fewer than eight bytes: the others are shifted out.
        differ = (eight[a] ^ eight[b]) << (8 * np.maximum(8 - left, 0)).astype(np.uint64) != 0
        same[k[differ]] = False
        more = ~differ & (left > 8)
        k, a, b, left = k[more], a[more] + 8, b[more] + 8, left[more] - 8
    return same


class NgramTable:
    """The distinct n-grams of a batch in open addressing.

    ``slots`` holds the slot of every occurrence. A slot has the ``buckets`` number of its n-gram
    and the ``counts`` of its occurrences.
    """

    def __init__(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, buckets: int = BUCKETS):
        n, raw = len(begin), data.tobytes()
        keys = xxhash64(data, begin, end)
        mask = (1 << (3 * n // 2).bit_length()) - 1
        owner = np.full(mask + 1, -1, np.int32)
        self.slots = (keys & np.uint64(mask)).astype(np.int64)
        left = np.arange(n, dtype=np.int32)
        while len(left):
            at = self.slots[left]
            free = owner[at] < 0
            # Of several n-grams that want a free slot the last gets it; equal ones move together.
            owner[at[free]] = left[free]
            same = keys[left] == keys[owner[at]]
            same[same] = equal_spans(data, begin, end, left[same], owner[at][same])
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) & mask
        self.counts = np.bincount(self.slots, minlength=mask + 1)
        self.buckets = np.zeros(mask + 1, np.int64)
        used = np.flatnonzero(owner >= 0)
        spans = map(slice, begin[owner[used]].tolist(), end[owner[used]].tolist())
        self.buckets[used] = np.fromiter(map(zlib.crc32, map(raw.__getitem__, spans)), np.int64, len(used)) % buckets


def bucket_counts(docs: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    found = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, starts in text_slices(batch.column(0)):
                table = NgramTable(*ngrams(data, starts)[:3], buckets)
                total += np.bincount(table.buckets, table.counts, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], schema=found)

    rows = docs.select(text_column).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and the corpus."""
    size = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def _weigher(gains: np.ndarray):
    def weigh(texts: pa.Array) -> pa.Array:
        words, grams, weights = [], [], []
        for _, data, starts in text_slices(texts):
            *spans, counts = ngrams(data, starts)
            table = NgramTable(*spans, len(gains))
            text = np.repeat(np.arange(len(counts)), counts)
            pairs = np.repeat(np.arange(len(counts)), np.maximum(counts - 1, 0))
            gain = gains[table.buckets[table.slots]]
            total = np.bincount(np.concatenate([text, pairs]), gain, len(counts)).astype(np.int64)
            size = counts + np.maximum(counts - 1, 0)
            words.append(counts)
            grams.append(size)
            weights.append(np.where(size > 0, total // np.maximum(size, 1), 0))
        columns = [pa.array(np.concatenate([np.empty(0, np.int64), *c]).astype(np.int64)) for c in (words, grams, weights)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, "n_words long, n_features long, weight long").asNondeterministic()


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, id_column: str = "doc_id",
             text_column: str = "text", least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those like ``target`` likelier.

    Both tables need ``text_column``. Returns for every row of ``docs`` its id, ``n_words``,
    ``n_features`` (words and word pairs), ``weight``, ``score`` and, if drawn, its ``rank`` from 1.
    Ties go to the smaller id. The draw depends on texts, ids and ``seed`` only. A null or empty text
    has no words and weight 0; repeated rows count as rows of their own; an empty target gives
    weights by the corpus alone.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, buckets), bucket_counts(target, text_column, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), F.col(id_column)), 256), 1, 8), 16, 10)
    share = (noise.cast("double") + 0.5) / 4294967296.0
    weighed = docs.select(F.col(id_column), _weigher(gains)(F.col(text_column)).alias("_w")).select(
        id_column, "_w.*")
    scored = kept(weighed.withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))))
    able = F.col("n_words") >= least_words
    drawn = scored.agg(F.floor(F.lit(percent) * F.count_if(able) / 100)).scalar()
    placed = number_rows(scored.withColumns({"_short": ~able, "_down": -F.col("score")}),
                         ["_short", "_down", id_column], "_place")
    return placed.select(*scored.columns, F.when(able & (F.col("_place") < drawn), F.col("_place") + 1).alias("rank"))
