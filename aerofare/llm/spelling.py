"""Group the spelling variants of a corpus' words: words that differ by one letter.

The words are laid out in two tries, one read forwards and one backwards, whose nodes are numbered. A
word with one letter left out is then a pair of numbers: the node of the letters before the gap and
the node of those after it. Two words that differ by a replaced letter share such a pair. A word that
lacks a letter of another is found where the other's pair with a gap equals its own pair without one.
A pair has at most one word for each letter that fits the gap, so no group of words grows large.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.llm.graph import kept

#: Runs of these characters are words; only A-Z are lower-cased.
WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Node numbers of one partition; those below are the nodes that partitions share.
NODES = 1 << 40


def word_counts(docs: DataFrame, text_column: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """The words of all texts that have ``shortest`` letters and ``least`` occurrences: word, n."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_column, F.lit(WORD), F.lit(0))).alias("run"))
    runs = runs.where(F.length("run") >= shortest).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    words = runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least)


def common_start(a: str, b: str) -> int:
    """The number of letters with which both words begin."""
    return len(os.path.commonprefix((a, b)))


def shared_paths(firsts: list[str]) -> list[list[int]]:
    """Numbers of the trie nodes on the way to each of some sorted words."""
    paths, path, last, fresh = [], [], "", 1
    for word in firsts:
        same = common_start(last, word)
        path = path[:same] + list(range(fresh, fresh + len(word) - same))
        fresh += len(word) - same
        paths.append(path)
        last = word
    return paths


def trie_paths(words: DataFrame, name: str) -> DataFrame:
    """Add the array ``name``: the numbers of the trie nodes after each letter of ``key``.

    ``words`` has distinct keys. They are sorted, and each task numbers the nodes of its own range,
    since a word shares nodes with its neighbours in the order. Two ranges share only nodes on the
    way to the first word of a range, so these few words, one a partition, are numbered beforehand.
    """
    ordered = kept(words.orderBy("key"))
    found = ordered.groupBy(F.spark_partition_id()).agg(F.min("key").alias("key")).collect()
    firsts = sorted(row.key for row in found)
    paths = shared_paths(firsts)
    places = {word: k for k, word in enumerate(firsts)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, last, after, beyond, fresh = None, "", "", [], 0
        for batch in batches:
            rows = []
            for word in batch.column("key").to_pylist():
                if path is None:
                    k = places[word]
                    path, fresh = paths[k], (k + 1) * NODES
                    if k + 1 < len(firsts):
                        after, beyond = firsts[k + 1], paths[k + 1]
                else:
                    same = common_start(last, word)
                    path = path[:same] + beyond[same:common_start(after, word)]
                    new = len(word) - len(path)
                    path += range(fresh, fresh + new)
                    fresh += new
                last = word
                rows.append(path)
            yield batch.append_column(name, pa.array(rows, pa.list_(pa.int64())))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return ordered.mapInArrow(number, f"{columns}, {name} array<long>")


def _node(path: str, letters: Column) -> Column:
    return F.when(letters == 0, F.lit(0).cast("long")).otherwise(F.get(path, letters - 1))


def neighbours(words: DataFrame) -> DataFrame:
    """For each word with near words: ``word``, ``n_near`` and ``best``, the most frequent of them.

    ``words`` has distinct words and their number of occurrences ``n``. ``best`` is a struct of the
    negative number and the word, so that ties go to the first in code-point order.
    """
    paths = trie_paths(words.select("word", "n", F.col("word").alias("key")), "heads")
    paths = trie_paths(paths.select("word", "n", "heads", F.reverse("word").alias("key")), "tails")
    size = F.length("word")

    def pair(at: Column, gap: int, counted: Column) -> Column:
        return F.struct(_node("heads", at).alias("head"), _node("tails", size - at - gap).alias("tail"),
                        F.lit(gap == 1).alias("gap"), counted.alias("counted"))

    # Leaving out any of several equal letters in a row gives the same word: only the first counts.
    gaps = F.transform(F.sequence(F.lit(0), size - 1), lambda i: pair(
        i, 1, (i == 0) | (F.get("heads_letters", i) != F.get("heads_letters", i - 1))))
    wholes = F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, 0, F.lit(True)))
    entries = paths.withColumn("heads_letters", F.split("word", "")).select(
        "word", "n", F.explode(F.concat(gaps, wholes)).alias("e")).select("word", "n", "e.*")
    groups = entries.groupBy("head", "tail").agg(F.collect_list(
        F.struct("word", "n", "gap", "counted")).alias("group")).where(F.size("group") > 1)
    # Two words without a gap can't share a pair, so one of every two has a gap.
    near = groups.select("group", F.explode("group").alias("own")).select("own.word", F.filter("group", lambda other: (
        other["word"] != F.col("own.word")) & ((F.col("own.gap") & other["gap"]) | (
            F.col("own.counted") & other["counted"]))).alias("near"))
    best = F.array_min(F.transform("near", lambda other: F.struct((-other["n"]).alias("down"), other["word"].alias("word"))))
    return near.where(F.size("near") > 0).select("word", F.size("near").alias("count"), best.alias("best")).groupBy(
        "word").agg(F.sum("count").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one: word, root.

    Each round doubles the steps taken. A form is several times as frequent as its word, so no
    chain is long and none is a circle.
    """
    steps = kept(forms.select("word", F.col("form").alias("root")))
    while True:
        later = steps.select(F.col("word").alias("root"), F.col("root").alias("later"))
        further = kept(steps.join(later, "root", "left").select("word", "root", "later"))
        if further.where("later is not null").isEmpty():
            return steps
        steps = further.select("word", F.coalesce("later", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_column: str = "text", shortest: int = 6, least: int = 5,
                      times: int = 5) -> DataFrame:
    """Every frequent word of a corpus with the form that it is probably a misspelling of.

    Words are runs of letters up to U+00FF, A-Z lower-cased, with at least ``shortest`` letters and
    ``least`` occurrences. Returns ``word``; ``form``, its most frequent near word if that is at least
    ``times`` as frequent (else null); ``root``, where the forms end (the word itself without one);
    ``n``, ``n_near`` and ``form_n``, the occurrences, near words and the form's occurrences. Null and
    empty texts have no words, repeated rows count again, and an empty table gives an empty result.
    """
    words = kept(word_counts(docs, text_column, shortest, least))
    near = kept(neighbours(words).join(words, "word").select(
        "word", "n_near", F.when(-F.col("best.down") >= times * F.col("n"), F.col("best")).alias("best")))
    near = near.select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.down")).alias("form_n"))
    roots = last_forms(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
