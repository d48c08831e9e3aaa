"""The shingle join against all pairs compared by brute force."""

import random
import re

from aerofare.llm import ngram_join


def sets_of(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def expected(rows):
    """component_id by comparing every two documents."""
    sets = {i: sets_of(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def copies(seed, groups, most, words):
    """Invented texts: groups of copies with a growing number of changed words."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    boilerplate = rng.choices(vocabulary, k=30)
    texts = []
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.randint(*words)) + boilerplate
        for _ in range(rng.randint(1, most)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.similar_texts(df).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows)


def test_matches_brute_force_on_groups_of_copies(spark):
    odd = [None, "", " \t\n", "one", "ONE", "one two three", "One  two\tthree", "é É", "a b c d e",
           "A B C D E", "x " * 3000, "x " * 2999]
    rows = list(enumerate(odd + copies(1, 40, 8, (3, 160))))
    check(spark, rows)


def test_matches_brute_force_with_long_lists_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LONG_LIST", 6)
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    check(spark, list(enumerate(copies(2, 4, 90, (60, 90)))))


def test_rows_sent_grow_in_proportion_to_a_group_of_near_copies(spark):
    """Ten blocks of copies of one set: each row is sent about twice, not once for every other block."""
    from pyspark.sql import functions as F

    from aerofare.llm import graph

    sent = []

    def with_sets(tiles):
        sent.append(tiles.count())
        return tiles.withColumn("tokens", F.array(F.lit(1), F.lit(2), F.lit(3), F.col("id") + 10))

    def alike(shared, _):
        return shared >= 3

    rows = spark.range(320).select(F.lit(5).alias("group"), F.lit(320).alias("size"), "id")
    found = graph.components(graph.group_links(rows, with_sets, alike, [], 32)).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(320)}
    assert len(sent) == 1 and sent[0] < 3 * 320


def test_group_links_connect_rows_outside_the_largest_component(spark):
    """Chains of neighbours in one group, most of them not in the block that all rows meet first."""
    from pyspark.sql import functions as F

    from aerofare.llm import graph

    def with_sets(tiles):
        return tiles.withColumn("tokens", F.array(F.col("id"), F.col("id") + 1))

    rows = spark.range(100).where("id % 10 <> 9").select(
        F.lit(5).alias("group"), F.lit(90).alias("size"), "id")
    links = graph.group_links(rows, with_sets, lambda shared, _: shared >= 1, [], 16)
    found = {r.node: r.root for r in graph.components(links).collect()}
    assert found == {i: i - i % 10 for i in range(100) if i % 10 != 9}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    from aerofare.llm import graph

    stored = []
    monkeypatch.setattr(graph, "kept", lambda df: stored.append(1) or df.checkpoint())
    links = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    assert {r.root for r in graph.components(links).collect()} == {0}
    assert len(stored) < 20


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string, component_id string, n int"
    empty = spark.createDataFrame([], schema)
    assert ngram_join.similar_texts(empty).collect() == []
    text = "the same few words in every row"
    rows = [(None, text, "x", 1), (3, text, "y", 2), (3, text, None, None), (5, text, "z", 0)]
    got = ngram_join.similar_texts(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (3, 3), (3, 3), (5, 3)]


def test_hashes_of_a_very_long_text_leave_no_tables_behind():
    import numpy as np

    from aerofare.llm import shingles

    word = np.frombuffer(b"Skylark", np.uint8)
    long = np.concatenate([np.full(3 * shingles.SLICE_BYTES, ord("x"), np.uint8), word])
    far = shingles.SpanHasher(long)(np.array([len(long) - 7]), np.array([len(long)]))
    near = shingles.SpanHasher(word)(np.array([0]), np.array([7]))
    assert far == near
    assert len(shingles._powers[0]) <= 2 * shingles.SLICE_BYTES
