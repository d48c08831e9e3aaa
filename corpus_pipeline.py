"""From raw documents to training ids: a chain of stages, each stored before the next one reads it.

``STAGES`` lists the stages as (name, function). A function takes the session, the documents that
the stage before has kept, and the folder of the tables, and returns the documents that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.llm import contamination, ngram_join, pieces, queries, surrogates, toxicity
from aerofare.llm.graph import only_ids
from aerofare.session import scratch_path


#: Memory for words that a Python worker keeps, small because it has served other stages before.
WORD_BYTES = 16 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scored = toxicity.score_toxicity(docs, queries.read(spark, sf_dir, "labels"))
    return scored.where("predicted = 0").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar texts.

    Rows with the same id are one document: the row whose text comes first in order stays.
    """
    groups = ngram_join.similar_texts(docs)
    others = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("id"))
    left = only_ids(docs.withColumn("id", F.col("doc_id")), others, "left_anti")
    repeated = docs.groupBy(F.col("doc_id").alias("id")).count().where("count > 1 and id is not null")
    firsts = only_ids(left, repeated).groupBy("id").agg(F.min_by(
        F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("first")).select("first.*")
    return only_ids(left, repeated, "left_anti").select(docs.columns).unionByName(firsts)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    found = contamination.find_test_items(docs, queries.read(spark, sf_dir, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets; ``n_chars`` follows the text."""
    changed = surrogates.with_surrogates(docs, queries.SURROGATE_KEY)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's piece ids, with its id, language and source."""
    return pieces.encode(docs, kept_bytes=WORD_BYTES).select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("piece encoding", encode_pieces),
]


#: The setting for the size of the batches that Python workers get, and its value here. A worker serves
#: several stages and holds a batch in several forms, so its memory follows from the batch, not the rows.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored in the shared folder."""
    docs = queries.read(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    before = spark.conf.get(BATCH_SETTING, None)
    spark.conf.set(BATCH_SETTING, before or BATCH_BYTES)
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{number}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(BATCH_SETTING)
    return docs
