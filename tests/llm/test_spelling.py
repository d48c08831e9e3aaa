"""Spelling variants against a comparison of every two words; all words are made up."""

import random
from collections import Counter

from aerofare.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_hand(texts, shortest, least):
    counts = Counter(w for t in texts for w in (t or "").split())
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best
    rows = []
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return sorted(rows, key=str)


def test_matches_a_comparison_of_all_words(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abé", k=rng.randint(3, 6))) for _ in range(400)] + ["b" * 3000, "b" * 2999]
    texts = [None, ""] + [" ".join([w] * rng.choice([1, 2, 10, 60, 400])) for w in words]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = spelling.spelling_variants(docs, shortest=3, least=2)
    assert sorted(map(tuple, got.collect()), key=str) == by_hand(texts, 3, 2)


def test_words_case_chains_and_empty_tables(spark):
    text = " ".join(["Letters"] * 125 + ["leTTer"] * 25 + ["lettér"] * 5 + ["ÀLLETTER"] * 5 + ["short"] * 9 + ["seldom"] * 4)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert got == {"letters": (None, "letters", 1, None), "letter": ("letters", "letters", 2, 125),
                   "lettér": ("letter", "letters", 1, 25), "Àlletter": (None, "Àlletter", 0, None)}
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def test_ranges_of_words_share_their_nodes(spark):
    words = sorted({"".join(p) for p in random.Random(7).choices([a + b + c for a in "abc" for b in "abc" for c in "abcde"], k=60)})
    rows = spark.createDataFrame([(w,) for w in words], "key string").repartition(7)
    nodes = {}
    for r in spelling.trie_paths(rows, "path").collect():
        for k, node in enumerate(r.path, 1):
            assert nodes.setdefault(r.key[:k], node) == node
    assert len(set(nodes.values())) == len(nodes)
