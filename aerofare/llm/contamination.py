"""Passages of test questions and answers inside a corpus.

All windows of the normalised test items go into one Aho-Corasick automaton, and every document
is scanned with it once. Hits are reported with their place in the original text.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.llm.graph import kept

#: Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FINDINGS = ("struct<n_words:long,hit_words:array<int>,items:array<long>,"
             "passages:array<struct<start:int,end:int>>>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def windows_of(words: list[bytes], width: int) -> list[list[bytes]]:
    """All runs of ``width`` words; fewer words, but not none, are one window."""
    return [words[i:i + width] for i in range(max(1, len(words) - width + 1))] if words else []


def _joined(words: list[bytes]) -> str:
    """Words between spaces, one character for each byte, so that matches keep word bounds."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def automaton_of(items: list[tuple[int, str]], width: int) -> tuple[ahocorasick.Automaton, list[list[int]]]:
    """The automaton of all windows, and for each window the items that have it."""
    owners: list[list[int]] = []
    automaton = ahocorasick.Automaton()
    for item, text in items:
        for window in windows_of(words_of(text), width):
            key = _joined(window)
            if key not in automaton:
                automaton.add_word(key, (len(owners), len(window)))
                owners.append([])
            owners[automaton.get(key)[0]].append(item)
    automaton.make_automaton()
    return automaton, owners


def passages_of(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as places (in characters, end exclusive) in the original text."""
    raw = text.encode("utf-8", "replace")
    places = [m.span() for m in _WORD.finditer(raw)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    at = lambda byte: len(raw[:byte].decode("utf-8"))
    return [{"start": at(places[a][0]), "end": at(places[b - 1][1])}
            for a, b in zip(edges[::2], edges[1::2])]


def find_passages(items: list[tuple[int, str]], width: int) -> Column:
    """The findings in the column ``text``, for a list of (item, text)."""
    state: list = []

    def scan(texts: pa.Array) -> pa.Array:
        if not state:
            state.append(automaton_of(items, width))
        automaton, owners = state[0]
        rows = []
        for text in texts.to_pylist():
            words = words_of(text)
            found = list(automaton.iter(_joined(words))) if words and len(automaton) else []
            row = {"n_words": len(words), "hit_words": [], "items": [], "passages": []}
            if found:
                ends = np.cumsum([len(w) + 1 for w in words])
                change = np.zeros(len(words) + 1, np.int64)
                for last, (_, length) in found:
                    word = int(np.searchsorted(ends, last)) + 1
                    change[word - length] += 1
                    change[word] -= 1
                hit = np.cumsum(change[:-1]) > 0
                row |= {"hit_words": np.flatnonzero(hit).tolist(), "passages": passages_of(text, hit),
                        "items": sorted({i for _, (window, _) in found for i in owners[window]})}
            rows.append(row)
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())), ("items", pa.list_(pa.int64())),
            ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return F.arrow_udf(scan, _FINDINGS).asNondeterministic()(F.col("text"))


def find_test_items(docs: DataFrame, benchmark: DataFrame, width: int = 13,
                    pass_bytes: int = 400_000) -> DataFrame:
    """Mark the words of ``docs`` (text) that repeat ``width`` words in a row of a test item.

    ``benchmark`` has item_id and text; an item of fewer words counts as one window. Adds

    * ``n_words`` and ``n_hit``: the document's words, and those inside any occurrence of a window;
    * ``items``: ids of the items with occurring windows;
    * ``passages``: the hit runs as start and end (exclusive) in characters of the original text;
    * ``contaminated``: whether words are hit, and at least one in twenty,

    replacing columns of these names. Null and empty texts have no words; items with a null id
    or text are ignored. A benchmark of more than ``pass_bytes`` is scanned for in several
    automata, one pass after the other, each over a part of the items. An automaton takes about 400
    times the memory of its items in every Python worker, 170 MB at the default.
    """
    tests = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), "text")
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-total // pass_bytes))
    names = [f"_findings_{k}" for k in range(passes)]
    found = docs
    for k, name in enumerate(names):
        part = tests.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        found = found.withColumn(name, find_passages([tuple(r) for r in part.collect()], width))
        found = kept(found) if passes > 1 else found
    union = lambda field: F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(c)[field] for c in names)))))
    return (
        found.withColumns({
            "n_words": F.col(names[0])["n_words"], "n_hit": F.size(union("hit_words")).cast("long"),
            "items": union("items"), "passages": union("passages")})
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
        .drop(*names)
    )
