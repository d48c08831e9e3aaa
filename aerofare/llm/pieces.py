"""SentencePiece encoding and decoding of whole texts by a streaming Viterbi search.

The search walks over the text once and keeps, for every position that a path of pieces reaches,
the last piece of the surviving path. For a unigram model that is the path with the best sum of
scores. For a BPE model it is the only path on which no two neighbouring pieces would have been
merged differently, which is the path that the merges produce. No piece is longer than the
longest of the vocabulary, so only the positions of a window of that length can still be
continued; as soon as all their paths run through one boundary, the ids before it are final.

Where no piece of the vocabulary can span, as between a word and the next space, paths always
meet. Texts are cut there; words repeat, and each worker process keeps the ids of those it met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
#: Bytes of words and ids that a worker process keeps, an entry's own room, and pairs of pieces.
KEPT_BYTES, ENTRY_BYTES, PAIRS_KEPT = 40_000_000, 300, 200_000
_LATIN = "a-zA-ZÀ-ɏ"
#: Ways to cut a text into words, the finer first. A way is right if no piece has a cut inside.
_CUTS = (re.compile(f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+"),
         re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
         re.compile(".+", re.DOTALL))
#: What stands before the first piece, and for a character that is written as its bytes.
_START, _BYTES = -1, -2


class Pieces(dict):
    """A vocabulary with its search. As a dictionary it maps words to their ids as int32 bytes."""

    def __init__(self, model: bytes, kept_bytes: int = KEPT_BYTES):
        super().__init__()
        proto = model_format.ModelProto.FromString(model)
        kinds = model_format.ModelProto.SentencePiece
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        self.leading_space = rules.add_dummy_prefix
        self.merges = proto.trainer_spec.model_type == model_format.TrainerSpec.BPE
        self.scores = [p.score for p in proto.pieces]
        self.bytes_as = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces)
                         if p.type == kinds.BYTE}
        if len(self.bytes_as) < 256:
            raise ValueError("the model has no piece for every byte")
        self.known = {p.piece: i for i, p in enumerate(proto.pieces)
                      if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.text = [p.piece.replace(SPACE, " ").encode() if p.piece in self.known else b""
                     for p in proto.pieces]
        for byte, i in self.bytes_as.items():
            self.text[i] = bytes([byte])
        self.fronts = {p[:k]: -1 for p in self.known for k in range(1, len(p))} | self.known
        self.longest = max(map(len, self.known))
        self.words = next(cut for cut in _CUTS if all(map(cut.fullmatch, self.known))).findall
        self.unknown_score = min(self.scores[i] for i in self.known.values()) - 10
        self.pairs: dict[tuple[int, int], bool] = {}
        self.room = self.half = kept_bytes // 2
        self.older: dict[str, bytes] = {}
        self.names = {i: p for p, i in self.known.items()}

    def merged(self, word: str) -> list[str]:
        """The pieces that repeated merging of the best neighbours leaves of a short string."""
        parts = list(word)
        while len(parts) > 1:
            found = [(-self.scores[i], k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                     if (i := self.known.get(a + b)) is not None]
            if not found:
                break
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def neighbours(self, a: int, b: int) -> bool:
        """Whether merging leaves piece ``b`` whole after piece ``a`` (or at the start)."""
        expected = [self.names[i] for i in (a, b) if i >= 0]
        word = "".join(expected)
        fits = (len(expected) == 1 or word not in self.known) and self.merged(word) == expected
        if len(self.pairs) >= PAIRS_KEPT:
            self.pairs.clear()
        self.pairs[a, b] = fits
        return fits

    def search(self, text: str) -> list[int]:
        """The ids of a string of any length.

        For each position from ``base`` on, the lists hold the path's last piece, how far back that
        starts and the path's score. They span a window only: settled positions leave them.
        """
        fronts, merges, pairs, scores = self.fronts, self.merges, self.pairs, self.scores
        ids: list[int] = []
        base, n, longest = 0, len(text), self.longest
        room = min(n, 6 * longest) + 1
        last: list[int | None] = [_START] + [None] * (room - 1)
        sizes, totals = [0] * room, [0.0] * room
        for at in range(n):
            here = at - base
            before = last[here]
            if before is None:
                continue
            if here >= 4 * longest:
                done = self.settled(last, sizes, here)
                ids += self.path(text[base:base + done], last, sizes)
                del last[:done], sizes[:done], totals[:done]
                base, here = base + done, here - done
                more = max(0, min(n - base, 6 * longest) + 1 - len(last), here + longest + 1 - len(last))
                last += [None] * more
                sizes += [0] * more
                totals += [0.0] * more
            for size in range(1, min(longest, n - at) + 1):
                piece = fronts.get(text[at:at + size])
                if piece is None:
                    break
                if piece < 0:
                    continue
                end = here + size
                if merges:
                    if last[end] is None:
                        fits = pairs.get((before, piece))
                        if self.neighbours(before, piece) if fits is None else fits:
                            last[end], sizes[end] = piece, size
                elif last[end] is None or totals[end] < totals[here] + scores[piece]:
                    last[end], sizes[end], totals[end] = piece, size, totals[here] + scores[piece]
            if text[at] not in fronts:
                total = totals[here] + self.unknown_score
                if last[here + 1] is None or not merges and totals[here + 1] < total:
                    last[here + 1], sizes[here + 1], totals[here + 1] = _BYTES, 1, total
        return ids + self.path(text[base:], last, sizes)

    def settled(self, last: list, sizes: list[int], here: int) -> int:
        """The last boundary that the paths to all positions from ``here`` on have in common."""
        common: set[int] | None = None
        for end in range(here, min(here + self.longest, len(last))):
            if last[end] is not None:
                passed = {end}
                while end > 0:
                    end -= sizes[end]
                    passed.add(end)
                common = passed if common is None else common & passed
        return max(common or {0})

    def path(self, text: str, last: list, sizes: list[int]) -> list[int]:
        """The ids of the window's first ``text``; a character without a piece gives its bytes."""
        ids, end = [], len(text)
        while end > 0:
            if last[end] == _BYTES:
                ids += [self.bytes_as[b] for b in reversed(text[end - 1].encode())]
            else:
                ids.append(last[end])
            end -= sizes[end]
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        """The ids of a word that was not met lately.

        Words are kept in two halves. When the newer one is full it becomes the older one, whose words
        move back as they are met again, so frequent words stay and rare ones go.
        """
        found = self.older.pop(word, None)
        if found is None:
            found = np.array(self.search(word), np.int32).tobytes()
        size = len(word) + len(found) + ENTRY_BYTES
        if size > self.half:
            return found
        if size > self.room:
            self.older = self.copy()
            self.clear()
            self.room = self.half
        self[word] = found
        self.room -= size
        return found

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        text = (SPACE if self.leading_space else "") + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.__getitem__, self.words(text))), np.int32)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.leading_space and text.startswith(" ") else text


@lru_cache(maxsize=1)
def load(path: str, kept_bytes: int = KEPT_BYTES) -> Pieces:
    """The model in a file that every worker can open."""
    return Pieces(sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto(), kept_bytes)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


#: Rows that are worked on at a time: Python texts and numbers take several times the room of an array.
PART_ROWS = 200


def _in_parts(work: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    return pa.concat_arrays([work(values.slice(k, PART_ROWS)) for k in range(0, max(1, len(values)), PART_ROWS)])


def _encoder(path: str, kept_bytes: int):
    def encode(texts: pa.Array) -> pa.Array:
        pieces = load(path, kept_bytes)
        found = [None if t is None else pieces.encode(t) for t in texts.to_pylist()]
        lengths = [0 if ids is None else len(ids) for ids in found]
        offsets = pa.array(np.cumsum([0, *lengths], dtype=np.int32),
                           mask=np.array([*(ids is None for ids in found), False]))
        values = np.concatenate([np.empty(0, np.int32), *(ids for ids in found if ids is not None)])
        return pa.ListArray.from_arrays(offsets, pa.array(values))

    def run(texts: pa.Array) -> pa.Array:
        return _in_parts(encode, texts)

    return F.arrow_udf(run, T.ArrayType(T.IntegerType())).asNondeterministic()


def _decoder(path: str):
    def decode(ids: pa.Array) -> pa.Array:
        pieces, values = load(path, KEPT_BYTES), ids.flatten().to_numpy()
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        # A row at a time: Python numbers take ten times the room of the array.
        found = [pieces.decode(part.tolist()) for part in np.split(values, ends[:-1])]
        return pa.array(found, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    def run(ids: pa.Array) -> pa.Array:
        return _in_parts(decode, ids)

    return F.arrow_udf(run, "string").asNondeterministic()


def encode(docs: DataFrame, model: str | None = None, text_column: str = "text",
           ids_column: str = "piece_ids", kept_bytes: int = KEPT_BYTES) -> DataFrame:
    """Add each text's piece ids as ``ids_column`` (replacing a column of that name).

    ``model`` is the path of a SentencePiece model file that every worker can open; it defaults
    to the 32,000-piece model in the folder that TOKENIZER_DIR names. A null text gives null, an
    empty text no ids. Ids equal those of the SentencePiece library. ``kept_bytes`` is the memory that a
    worker may keep for words it has met; with less, frequent words are searched more often.
    """
    return docs.withColumn(ids_column, _encoder(model or default_model(), kept_bytes)(F.col(text_column)))


def decode(docs: DataFrame, model: str | None = None, ids_column: str = "piece_ids",
           text_column: str = "text") -> DataFrame:
    """Add the text of each row's piece ids as ``text_column`` (replacing a column of that name).

    Every text comes back as it was, except that U+2581, which stands for the space inside
    pieces, comes back as a space. Null ids give a null text.
    """
    return docs.withColumn(text_column, _decoder(model or default_model())(F.col(ids_column)))
