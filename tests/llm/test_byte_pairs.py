"""Byte-level BPE against the tokenizers library, and back; all texts are made up."""

import random
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aerofare.llm import byte_pairs, queries


@cache
def library():
    return Tokenizer.from_file(byte_pairs.default_vocabulary())


def test_ids_equal_the_library_and_decode(spark):
    rng = random.Random(1)
    parts = ["a", "the", "tion", " ", "  ", "\n", "é", "字", "😀", "12", ".", "lo", "\t", "Un", "'", "'s", "'re", "same",
             "<|endoftext|>", "<|endof", "text|>", "½", " ", "=", "\r\n", "　"]
    texts = [None, "", " ", "'s", "  'll", "lo" * 9000, "=" * 5000, "a" * 2_000_000] + [
        "".join(rng.choices(parts, k=rng.randint(1, 300))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = byte_pairs.decode(byte_pairs.encode(docs), text_column="back").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.back == r.text
        assert r.token_ids == (None if r.text is None else library().encode(r.text, add_special_tokens=False).ids)


def test_every_character_is_split_as_the_library_does():
    points = [c for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000][::7]
    texts = ["".join(f"a{chr(c)}1{chr(c)}!{chr(c)}\n{chr(c)}" for c in points[k:k + 2000]) for k in range(0, len(points), 2000)]
    found = byte_pairs.load(byte_pairs.default_vocabulary()).encode(pa.array(texts)).to_pylist()
    assert found == [e.ids for e in library().encode_batch(texts, add_special_tokens=False)]


def test_bytes_that_are_no_text_decode_to_replacement_marks():
    vocabulary = byte_pairs.load(byte_pairs.default_vocabulary())
    half = vocabulary.encode(pa.array(["字"])).to_pylist()[0][:1]
    assert vocabulary.decode(pa.array([half, None, []], pa.list_(pa.int32()))).to_pylist() == ["�", None, ""]


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        byte_pairs.Vocabulary(byte_pairs.default_vocabulary().replace("byte_bpe_50k", "word_bpe_49k"))


def test_empty_table_and_digests(spark, odd):
    assert byte_pairs.decode(byte_pairs.encode(spark.createDataFrame([], "text string"))).collect() == []
    texts = {r.doc_id: r.text or "" for r in queries.read(spark, odd, "documents").collect()}
    rows = queries.byte_encoded_documents(spark, odd).collect()
    assert len(rows) == queries.read(spark, odd, "documents").count()
    for r in rows[:200]:
        ids = library().encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(texts[r.doc_id].encode()).hexdigest())
