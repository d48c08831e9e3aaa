"""Importance resampling against a plain count of every n-gram; all texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from aerofare.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def by_hand(docs, target, buckets):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in docs for f in features(t)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    gain = [math.floor(1000 * math.log((t[k] + 1) * (s.total() + buckets) / ((s[k] + 1) * (t.total() + buckets))))
            for k in range(buckets)]
    rows = []
    for i, text in docs:
        words, grams = features(text)
        weight = sum(gain[bucket(f)] for f in grams) // len(grams) if grams else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(words), len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for place, r in enumerate(able[:25 * len(able) // 100], 1):
        r[5] = place
    return sorted(map(tuple, rows))


def test_matches_a_plain_count(spark):
    rng = random.Random(5)
    pool = ["alpha", "Beta", "ÉTÉ", "字", "x1", "a", "of", "w" * 40, "v" * 33 + "a", "v" * 33 + "b"]
    texts = [None, "", ".,;", "one", "w" * 70_000] + [
        rng.choice([" ", ", ", "\n"]).join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(200)]
    docs = list(enumerate(texts))
    target = ["alpha beta alpha", None, "x1, of a"]
    df = spark.createDataFrame([(i, t, "x", 1.0) for i, t in docs], "doc_id long, text string, weight string, rank double")
    for some in (target, []):
        got = resampling.resample(df, spark.createDataFrame([(t,) for t in some], "text string"), buckets=50)
        assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, got.collect())) == by_hand(docs, some, 50)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 30)] * 8 + [(None, "word " * 30)], "doc_id long, text string")
    got = resampling.resample(docs, docs.limit(0)).collect()
    assert len(got) == 9 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert resampling.resample(docs.limit(0), docs).collect() == []


def test_table_tells_equal_keys_with_other_bytes_apart(monkeypatch):
    words = [b"abcdefgh1", b"abcdefgh2", b"a", b"b", b"abcdefgh1", b"a", b"xy"]
    data = np.frombuffer(b"".join(words), np.uint8)
    end = np.cumsum([len(w) for w in words])
    begin = end - [len(w) for w in words]
    assert resampling.xxhash64(data, begin, end).tolist() == [xxh64_intdigest(w) for w in words]
    monkeypatch.setattr(resampling, "xxhash64", lambda data, begin, end: np.zeros(len(begin), np.uint64))
    table = resampling.NgramTable(data, begin, end, 1000)
    assert [table.counts[s] for s in table.slots] == [2, 1, 2, 1, 2, 2, 1]
    assert [table.buckets[s] for s in table.slots] == [zlib.crc32(w) % 1000 for w in words]
