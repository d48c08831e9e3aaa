"""Byte-level BPE encoding and decoding of whole texts, with forced boundaries.

A token is a run of bytes. Where two neighbouring bytes never stand inside any token of the
vocabulary, no merge can join them, so the ids before and after that place don't depend on each
other: it is a certain cut. Together with the places where the vocabulary's own rule splits texts
(words, numbers, other signs and white space), these cuts leave short fragments that repeat all over
a corpus. The distinct fragments of a batch are merged once each and their ids put together.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofare.llm.shingles import text_slices

#: Bytes of fragments and ids that a worker process keeps, counting an entry's own room.
KEPT_BYTES, ENTRY_BYTES = 64 << 20, 170
#: Longest fragment whose best pair is looked for by going through all of them.
SHORT = 100
#: A merge is one number: its rank, then the id that it gives.
ID_BITS = 24
ID_MASK, UNMERGED = (1 << ID_BITS) - 1, 1 << 62
OTHER, LETTER, NUMBER, WHITE = range(4)
#: English endings that form a token of their own after an apostrophe.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point: letter, number, white space or other."""
    every = "".join(" " if 0xD800 <= c < 0xE000 else chr(c) for c in range(0x110000))
    kinds = np.zeros(len(every), np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    return kinds


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def joined(parts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Pieces ``which`` of an array that holds pieces of the given sizes end to end."""
    begins, wanted = np.cumsum(sizes) - sizes, sizes[which]
    shift = begins[which] - (np.cumsum(wanted) - wanted)
    return parts[np.repeat(shift, wanted) + np.arange(wanted.sum())]


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        rule, model = spec["pre_tokenizer"] or {}, spec["model"]
        if (model["type"], rule.get("type"), spec["normalizer"]) != ("BPE", "ByteLevel", None) or (
                rule["add_prefix_space"] or not rule["use_regex"] or model.get("ignore_merges")):
            raise ValueError("only byte-level BPE vocabularies that leave the text as it is are supported")
        letters, names = byte_letters(), model["vocab"]
        added = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        if any(t[flag] for t in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens must match their exact text")
        tokens = [b""] * (1 + max([*names.values(), *added.values()]))
        inside = np.zeros((256, 256), bool)
        for name, i in names.items():
            token = bytes(map(letters.__getitem__, name))
            tokens[i] = token
            inside[list(token[:-1]), list(token[1:])] = True
        for token, i in added.items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.forced = ~inside.ravel()
        self.byte_ids = [names[letter] for letter, _ in sorted(letters.items(), key=lambda pair: pair[1])]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[names[a], names[b]] = rank << ID_BITS | names[a + b]
        self.added = added
        self.find_added = re.compile(b"|".join(map(re.escape, added)) or b"(?!)").finditer
        self.kept: dict[bytes, bytes] = {}
        self.room = KEPT_BYTES

    def cuts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where fragments begin in texts laid end to end; text i begins at ``starts[i]``."""
        n, raw = len(data), data.tobytes()
        whole = [m.span() for m in self.find_added(raw)]
        # A match that runs from one text into the next is none.
        whole = [(a, b) for a, b in whole if np.searchsorted(starts, a, "right") == np.searchsorted(starts, b)]
        at = np.flatnonzero((data & 0xC0) != 0x80)
        point = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        kind = character_kinds()[point]
        first = np.zeros(n + 1, bool)
        first[starts] = True
        first[[edge for span in whole for edge in span]] = True
        # Characters behind the last one, so that each has two that follow.
        first = np.concatenate([first[at], [True, True]])
        point = np.concatenate([point, [0, 0]])
        white = np.concatenate([kind == WHITE, [True]])
        begin = first[:-2].copy()
        begin[1:] |= (kind[1:] != kind[:-1]) & (white[1:-1] | (point[:-3] != 0x20))
        # The last white space before other text goes with that text.
        begin |= white[:-1] & ~white[1:] & ~first[1:-1]
        for ending in ENDINGS:
            found = np.flatnonzero(begin & (point[:-2] == ord("'")))
            for k, letter in enumerate(ending, 1):
                found = found[(point[found + k] == ord(letter)) & ~first[found + k]]
            begin[found + 1] = False
            after = found + 1 + len(ending)
            begin[after[after < len(begin)]] = True
        cut = np.zeros(n, bool)
        cut[at[begin]] = True
        cut[1:] |= self.forced[data[:-1].astype(np.int32) * 256 + data[1:]]
        for a, b in whole:
            cut[a + 1:b] = False
        return np.flatnonzero(cut)

    def merge(self, fragment: bytes) -> list[int]:
        """The ids that are left when the best pairs are merged first, from left to right."""
        ids: list[int] = [self.byte_ids[b] for b in fragment]
        best = self.merges.get
        if len(ids) > SHORT:
            return self.merge_long(ids)
        ranks = [best(pair, UNMERGED) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != UNMERGED:
            k = ranks.index(rank)
            ids[k:k + 2] = [rank & ID_MASK]
            del ranks[k]
            if k:
                ranks[k - 1] = best((ids[k - 1], ids[k]), UNMERGED)
            if k < len(ranks):
                ranks[k] = best((ids[k], ids[k + 1]), UNMERGED)
        return ids

    def merge_long(self, ids: list[int | None]) -> list[int]:
        """As ``merge``, with a queue of pairs, so that a long run without a cut takes no square of time."""
        n, best = len(ids), self.merges.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(rank, k) for k, pair in enumerate(zip(ids, ids[1:])) if (rank := best(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, k = heapq.heappop(queue)
            gone = after[k]
            if gone == n or best((ids[k], ids[gone])) != rank:
                continue  # one of the two has been merged with another in the meantime
            ids[k], ids[gone], after[k] = rank & ID_MASK, None, after[gone]
            if after[k] < n:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < n and (rank := best((ids[left], ids[after[left]]))) is not None:
                    heapq.heappush(queue, (rank, left))
        return [i for i in ids if i is not None]

    def fragment_ids(self, fragment: bytes) -> bytes:
        """A fragment's ids as int32 bytes."""
        ids = self.kept.get(fragment)
        if ids is None:
            own = self.added.get(fragment)
            ids = array("i", self.merge(fragment) if own is None else [own]).tobytes()
            size = len(fragment) + len(ids) + ENTRY_BYTES
            if size > self.room:
                self.kept.clear()
                self.room = KEPT_BYTES
            if size <= self.room:
                self.kept[fragment] = ids
                self.room -= size
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of every text as a list; a null text gives null."""
        values, sizes = [np.empty(0, np.int32)], []
        for _, data, starts in text_slices(texts):
            if not len(data):
                sizes.append(np.zeros(len(starts) - 1, np.int64))
                continue
            cuts = self.cuts(data, starts)
            bounds = np.append(cuts, len(data))
            fragments = pa.Array.from_buffers(pa.large_binary(), len(cuts), [
                None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
            ids = [self.fragment_ids(f) for f in fragments.dictionary.to_pylist()]
            lengths, which = np.array(list(map(len, ids))) // 4, fragments.indices.to_numpy()
            values.append(joined(np.frombuffer(b"".join(ids), np.int32), lengths, which))
            upto = np.concatenate([[0], np.cumsum(lengths[which])])
            sizes.append(np.diff(upto[np.searchsorted(bounds, starts)]))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1)
        missing = np.append(texts.is_null().to_numpy(zero_copy_only=False), False)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32), mask=missing), pa.array(np.concatenate(values)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids; bytes that are no UTF-8 become U+FFFD."""
        found = self.tokens.take(ids.flatten())
        ends = np.frombuffer(found.buffers()[1], np.int64)[found.offset:found.offset + len(found) + 1]
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        offsets = ends[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
        text = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), found.buffers()[2]])
        try:
            text = text.cast(pa.string())
        except pa.ArrowInvalid:
            text = pa.array([t.decode("utf-8", "replace") for t in text.to_pylist()], pa.string())
        return pa.compute.if_else(ids.is_null(), pa.scalar(None, pa.string()), text)


@lru_cache(maxsize=1)
def load(path: str) -> Vocabulary:
    """The vocabulary in a file that every worker can open."""
    return Vocabulary(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, vocabulary: str | None = None, text_column: str = "text",
           ids_column: str = "token_ids") -> DataFrame:
    """Add each text's token ids as ``ids_column`` (replacing a column of that name).

    ``vocabulary`` is the path of a byte-level BPE tokenizer file that every worker can open; it
    defaults to the 50,000-token one in the folder that TOKENIZER_DIR names. A null text gives
    null, an empty text no ids. Ids equal those of the tokenizers library; the text of an added
    token, such as an end mark, becomes that token.
    """
    path = vocabulary or default_vocabulary()

    def run(texts: pa.Array) -> pa.Array:
        return load(path).encode(texts)

    ids = F.arrow_udf(run, T.ArrayType(T.IntegerType())).asNondeterministic()
    return docs.withColumn(ids_column, ids(F.col(text_column)))


def decode(docs: DataFrame, vocabulary: str | None = None, ids_column: str = "token_ids",
           text_column: str = "text") -> DataFrame:
    """Add the text of each row's token ids as ``text_column`` (replacing a column of that name).

    Every text comes back as it was. Null ids give a null text; an id outside the vocabulary is an
    error.
    """
    path = vocabulary or default_vocabulary()

    def run(ids: pa.Array) -> pa.Array:
        return load(path).decode(ids)

    text = F.arrow_udf(run, "string").asNondeterministic()
    return docs.withColumn(text_column, text(F.col(ids_column)))
