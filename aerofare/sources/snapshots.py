"""Materialised intermediate tables, keyed by a fingerprint of their inputs.

Several jobs start from the same derived table (the prepared fares, the decoded requests).
Instead of recomputing the parse, deduplication and trimming in every job, the derived table is
written once under ``<checkpoint root>/snapshots/<name>-<fingerprint>`` and later jobs read it.
The fingerprint covers the input files (path, size, modification time) and a version string, so
a changed input or a changed derivation yields a new snapshot and a stale one is never read.
Writing goes to a private folder that is renamed into place when complete, so concurrent jobs
never read a half-written snapshot; a written table also cuts the lineage of what follows.
"""

from __future__ import annotations

import functools
import hashlib
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.session import checkpoint_root, path_exists


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@functools.cache
def code_version() -> str:
    """A hash of this package's source, so a changed derivation never reads an old snapshot."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as f:
                    h.update(name.encode())
                    h.update(f.read())
    return h.hexdigest()[:12]


def fingerprint(spark: SparkSession, paths: Sequence[str], version: str) -> str:
    """A short hash of every file under ``paths`` (name, size, modification time) and the code.

    The files are listed and hashed by Spark; their contents aren't read.
    """
    h = hashlib.sha1(f"{version}|{code_version()}".encode())
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        entry = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
        h.update(str(tuple(files.agg(F.count(F.lit(1)), F.bit_xor(entry)).first())).encode())
    return h.hexdigest()[:20]


def materialized(spark: SparkSession, name: str, inputs: Sequence[str], version: str,
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The snapshot of ``build()`` for the current state of ``inputs``, written if missing."""
    key = fingerprint(spark, inputs, version)
    base = f"{checkpoint_root(spark)}/snapshots"
    final = f"{base}/{name}-{key}"
    if not path_exists(spark, f"{final}/_SUCCESS"):
        tmp = f"{base}/.{name}-{key}-{uuid.uuid4().hex[:8]}"
        build().write.parquet(tmp)
        src, fs = _hadoop_fs(spark, tmp)
        dst, _ = _hadoop_fs(spark, final)
        if not fs.rename(src, dst):
            if not path_exists(spark, f"{final}/_SUCCESS"):
                raise RuntimeError(f"could not publish snapshot {tmp} as {final}")
            fs.delete(src, True)  # another job published the same snapshot first
    return spark.read.parquet(final)


def bucketed(spark: SparkSession, name: str, inputs: Sequence[str], version: str, key: str, buckets: int,
             build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` as a table stored in ``buckets`` by ``key``, for the current state of ``inputs``.

    Two tables with equal buckets join on ``key`` without a shuffle. The table is registered in the
    session's catalog under a name made from the state of its inputs, and written if that name is new
    there. Its files lie under the checkpoint root.
    """
    table = f"{name}_{fingerprint(spark, inputs, f'{version}|{buckets}')}"
    if not spark.catalog.tableExists(table):
        path = f"{checkpoint_root(spark)}/buckets/{table}-{uuid.uuid4().hex[:8]}"
        build().write.bucketBy(buckets, key).sortBy(key).option("path", path).mode("ignore").saveAsTable(table)
    return spark.table(table)
