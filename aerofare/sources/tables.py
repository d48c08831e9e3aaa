"""Readers for the Parquet tables a fare project keeps.

Every reader takes the folder that holds the tables and applies the declared schema, so a column
of the wrong type fails at read time rather than deep inside a job. Selecting the declared
columns lets Parquet prune everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofare import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``min_partitions`` tasks when the scan yields fewer.

    A table stored as a few large row groups scans in a few tasks, which leaves most cores idle
    during CPU-heavy parsing. Spreading such a scan costs one shuffle of the raw rows; a table
    that already scans in enough tasks (any large table) is left alone.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        scan_tasks = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    if scan_tasks < target:
        return df.repartition(target)
    return df


def _read_declared(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks declared columns: {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_fares(spark: SparkSession, root: str) -> DataFrame:
    """Raw itinerary rows with the declared raw schema (ten text columns, Price as bigint)."""
    return spread(_read_declared(spark, root, "fares", schemas.RAW_FARE_SCHEMA))


def read_fare_requests(spark: SparkSession, root: str) -> DataFrame:
    return spread(_read_declared(spark, root, "fare_requests", schemas.REQUEST_ENVELOPE_SCHEMA))


def read_price_history(spark: SparkSession, root: str) -> DataFrame:
    return _read_declared(spark, root, "price_history", schemas.HISTORY_SCHEMA)


def read_form_choices(spark: SparkSession, root: str) -> DataFrame:
    return _read_declared(spark, root, "form_choices", schemas.FORM_CHOICE_SCHEMA)


def read_model_scores(spark: SparkSession, root: str) -> DataFrame:
    return _read_declared(spark, root, "model_scores", schemas.MODEL_SCORE_SCHEMA)
