"""The corpus chain and the corpus queries over small tables; all texts and personal data are made up."""

import hashlib
import random
import re
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from aerofare.llm import pieces, queries
from aerofare.session import scratch_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def row(i, text, source="web"):
    return i, text, "en", source, None if text is None else len(text)


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder with documents, labels and benchmark, and the ids of the planted documents."""
    rng = random.Random(8)
    plain, bad = [f"word{k}" for k in range(3000)], ["nasty", "vile", "rotten"]
    text = lambda n: " ".join(rng.choices(plain, k=n))
    item = text(20)
    docs = [row(i, text(60) if i % 8 else " ".join(rng.choices(plain, k=56) + rng.choices(bad, k=6))) for i in range(1, 1201)]
    copied, long = text(200), text(30_000)
    docs += [row(2000, copied), row(2001, copied + " more"), row(2002, copied), row(2003, copied.upper()), row(2003, copied),
             row(2100, f"{text(10)} {item} {text(10)}"), row(2200, f"{text(40)} mail anna.s7@example.com now"),
             row(2300, None), row(2301, ""), row(2302, long, None), row(2303, text(60)), row(None, text(60))]
    docs.append(docs[-2])
    root = scratch_path(spark, "small-corpus")
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(1, 1201)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(7, item), (10, "none of these words"), (11, None), (12, item)], "item_id long, text string"
                          ).write.parquet(f"{root}/benchmark.parquet")
    return root


def test_the_chain_keeps_clean_documents_once(spark, corpus):
    docs = corpus_pipeline.run(spark, corpus)
    rows = docs.collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids))
    clean = {i for i in range(1, 1201) if i % 8}
    assert len(clean & set(ids)) >= 0.99 * len(clean) and len([i for i in ids if i and i <= 1200 and i % 8 == 0]) <= 2
    assert {i for i in ids if i and i > 1200} == {2000, 2200, 2300, 2301, 2302, 2303} and None in ids
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING, None) is None
    by_id = {r.doc_id: r for r in rows}
    before = {r.doc_id: r.text for r in queries.read(spark, corpus, "documents").collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    assert by_id[2300].piece_ids is None and by_id[2301].piece_ids == []
    for i in (2000, 2302, 2303, 1):
        assert by_id[i].piece_ids == model.encode(before[i])
    assert "anna.s7@example.com" not in model.decode(by_id[2200].piece_ids)


def test_stages_return_the_columns_of_documents_also_without_rows(spark, corpus):
    docs = queries.read(spark, corpus, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), corpus).collect() == []
        assert stage(spark, docs.limit(20), corpus).columns == docs.columns


def test_benchmark_columns_by_brute_force(spark, corpus):
    split = lambda t: WORDS.findall((t or "").lower())
    items = {r.item_id: split(r.text) for r in queries.read(spark, corpus, "benchmark").collect()}
    docs = queries.read(spark, corpus, "documents").where("doc_id > 1100")
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    got = {r.doc_id: r for r in queries.contaminated_documents(spark, corpus).where("doc_id > 1100").collect()}
    for i, text in texts:
        if i == 2003:
            continue
        words, hit, found = split(text), set(), set()
        windows = {tuple(own[a:a + 13]): set() for own in items.values() if own for a in range(max(1, len(own) - 12))}
        for item, own in items.items():
            for a in range(max(1, len(own) - 12) if own else 0):
                windows[tuple(own[a:a + 13])].add(item)
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(words[k:k + size])]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256, got[i].contaminated) == (
            len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    assert got[2100].contaminated and got[2100].n_items == 2


def test_shards_hold_every_row_once(spark, corpus):
    got = queries.sharded_documents(spark, corpus).collect()
    docs = queries.read(spark, corpus, "documents").collect()
    want = sorted((str(r.doc_id), len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in docs)
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == want
    shards = {}
    for r in got:
        assert (r.law, r.grown_shard) == ("rows", None)
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(shards) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_every_document_is_encoded_and_decoded(spark, corpus):
    assert queries.encoded_documents(spark, corpus).where(~F.col("same_text")).count() == 0
