"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Most texts carry no label, and a text that nobody marked may still be toxic. The classifier
therefore learns from positives and unlabelled texts: the risk on the negative class is the
risk of taking all unlabelled texts as negative, less the share that the positives among them
(the class prior) cause. That difference can't be negative for a true risk; when the estimate
falls below zero, the step goes the other way, which keeps the model from fitting the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofare.llm.shingles import SpanHasher, mix, text_slices, word_bounds

#: Words and their first letters are hashed into this many bits.
FEATURE_BITS = 18
#: A word is seen whole and by its first bytes, which inflected forms share.
FRONT_BYTES = (4, 5, 6)


def text_features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words of a slice of texts, one row a word, and words per text."""
    begin, end, counts = word_bounds(data, starts)
    hasher = SpanHasher(data)
    spans = [(k, np.minimum(begin + k, end)) for k in FRONT_BYTES] + [(0, end)]
    features = [mix(hasher(begin, stop) + np.uint64(k)) >> np.uint64(64 - FEATURE_BITS)
                for k, stop in spans]
    return np.stack(features, axis=1).astype(np.int64), counts


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def feature_sets(texts: pa.Array) -> pa.Array:
    """Each text's distinct features."""
    found = [np.empty(0, np.int32)]
    for _, data, starts in text_slices(texts):
        features, counts = text_features(data, starts)
        found += [np.unique(part).astype(np.int32)
                  for part in np.split(features, np.cumsum(counts)[:-1])]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([len(f) for f in found], dtype=np.int32)),
                                    pa.array(np.concatenate(found)))


@dataclass
class ToxicityModel:
    """Weights per feature and a bias; a text's score is the logistic of the sum over its features."""

    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """The score of the column ``text``: 0 to 1, higher for a toxic text; null is empty."""
        weights, bias = self.weights, self.bias

        def scores(texts: pa.Array) -> pa.Array:
            found = [np.empty(0)]
            for _, data, starts in text_slices(texts):
                features, counts = text_features(data, starts)
                word, which = np.nonzero(weights[features])
                text = np.repeat(np.arange(len(counts)), counts)[word]
                once = np.unique((text << FEATURE_BITS) | features[word, which])
                total = np.bincount(once >> FEATURE_BITS, weights[once & ((1 << FEATURE_BITS) - 1)],
                                    len(counts))
                found.append(1 / (1 + np.exp(-np.clip(total + bias, -30, 30))))
            return pa.array(np.concatenate(found))

        return F.arrow_udf(scores, "double").asNondeterministic()(F.col("text"))


def telling_features(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int,
                     least_z: float, least_ratio: float) -> np.ndarray:
    """Features that clearly more toxic than unlabelled texts have."""
    a, b = toxic / n_toxic, other / n_other
    both = (toxic + other) / (n_toxic + n_other)
    spread = np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / n_toxic + 1 / n_other))
    return ((a - b) > least_z * spread) & (a > least_ratio * b)


def fit_sets(toxic: list[np.ndarray], other: list[np.ndarray], prior: float, *, steps: int = 200,
             rate: float = 0.1, shrink: float = 1e-5, least_z: float = 5.0,
             least_ratio: float = 4.0) -> ToxicityModel:
    """Minimise the non-negative risk of a logistic model over feature sets.

    Without toxic or other texts, every text gets a score of almost 0.
    """
    size = 1 << FEATURE_BITS
    if not toxic or not other:
        return ToxicityModel(np.zeros(size), -30.0)
    count = lambda sets: np.bincount(np.concatenate(sets), minlength=size)
    ratio = min(least_ratio, 0.5 / prior)
    keep = telling_features(count(toxic), count(other), len(toxic), len(other), least_z, ratio)
    sets = [s[keep[s]] for s in [*toxic, *other]]
    feature = np.concatenate(sets)
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    k, weights = len(toxic), np.zeros(size + 1)
    slope, scale = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        z = np.bincount(text, weights[feature], len(sets)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_negative = np.logaddexp(0, z)
        negative_risk = as_negative[k:].mean() - prior * as_negative[:k].mean()
        on_negative = np.concatenate([-prior * p[:k] / k, p[k:] / len(other)])
        if negative_risk >= 0:
            push = on_negative
            push[:k] += prior * (p[:k] - 1) / k
        else:
            push = -on_negative
        gradient = np.append(np.bincount(feature, push[text], size), push.sum())
        gradient[:-1] += shrink * weights[:-1]
        slope = 0.9 * slope + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient**2
        weights -= rate * (slope / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(weights[:-1], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 6_000,
          most_other: int = 14_000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    Confirmed examples are the texts labelled 1; the class prior is their share of all labels.
    The model is fitted on at most ``most_toxic`` of them and ``most_other`` texts taken
    whatever their label, both drawn by a hash of the id. Null labels and ids are ignored; a
    document that is labelled both ways counts as toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    total, share = known.agg(F.count(F.lit(1)), F.avg("toxic")).first()
    if not total or not share:
        return fit_sets([], [], 0.0)

    def drawn(ids: DataFrame, most: int) -> list[np.ndarray]:
        chosen = ids.select("doc_id").orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id").limit(most)
        rows = docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi")
        column = rows.select(feature_sets("text").alias("f")).toArrow()["f"].combine_chunks()
        sets = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
        return [s for c in sets for s in np.split(c.flatten().to_numpy(), c.offsets.to_numpy()[1:-1]
                                                  - c.offsets.to_numpy()[0])][:most]

    toxic = drawn(known.where("toxic = 1").join(docs.select("doc_id"), "doc_id", "left_semi"), most_toxic)
    return fit_sets(toxic, drawn(docs, most_other), min(float(share), 0.9))


def held_out() -> Column:
    """Whether a document is kept out of training, by its id alone: one in five."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text); labels of held-out documents are not used.

    Adds ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on), replacing
    columns of these names. Null and empty texts are scored as texts without words. Neither the
    labels nor any other column of a document enter its score.
    """
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    return docs.withColumns({"held_out": held_out(), "score": model.score()}).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
