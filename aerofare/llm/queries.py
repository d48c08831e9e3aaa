"""The corpus operators over a folder of tables, with the parameters that production runs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.llm import (byte_pairs, contamination, embedding_dedup, hilbert, host_reputation, ngram_join,
                          pieces, resampling, surrogates, toxicity)
from aerofare.sources.tables import table_path

#: Sites that are allowed or blocked whatever their reputation: verdict, host, start of the path.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
SHARDS = 24
#: A stand-in: a real run passes its own secret.
SURROGATE_KEY = "corpus-surrogates"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return ngram_join.similar_texts(read(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and which one of each to keep."""
    return embedding_dedup.near_vectors(read(spark, root, "embeddings"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    docs = pieces.encode(read(spark, root, "documents").select("doc_id", "text"))
    return pieces.decode(docs, text_column="decoded").select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("same_text"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from confirmed toxic and unlabelled texts."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, read(spark, root, "labels")).drop("text")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by site rules and by its host's share of good pages.

    The quality label recorded under a page's number is the page's outcome.
    """
    outcomes = read(spark, root, "labels").select(
        F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return host_reputation.judge_urls(read(spark, root, "pages").select("page_id", "url"), outcomes, SITE_RULES)


def anonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    return surrogates.with_surrogates(read(spark, root, "documents").select("doc_id", "text"), SURROGATE_KEY)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document along a curve through language, source and length.

    Shards have equal numbers of rows. Documents with equal metadata are ordered by a checksum of
    the text, which puts copies side by side.
    """
    text = F.col("text").cast("binary")
    rows = read(spark, root, "documents").select(
        "doc_id", "lang", "source", F.coalesce(F.length("text"), F.lit(0)).alias("characters"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    placed = hilbert.curve_shards(rows, ["lang", "source", "characters"], SHARDS, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat thirteen words in a row of a benchmark item."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_test_items(docs, read(spark, root, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
        "items", "passages")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn so that the draw resembles the benchmark's texts."""
    found = resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark").select("text"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def byte_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and the digest of the decoded text."""
    docs = read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = byte_pairs.decode(byte_pairs.encode(docs), text_column="decoded")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return found.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
