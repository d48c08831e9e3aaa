"""Session helpers.

Library code never builds a session on its own; jobs receive one. ``build_session`` is for the
command line and for tests: it sets the options every job in this package assumes (UTC session
time zone, ANSI mode, adaptive execution with skew handling) and leaves cluster sizing to the
deployment.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "aerofare", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is always read from the session; without
    it a cluster session can't share intermediate tables, which is an error. A local session
    without it gets a fresh local folder.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered is None:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aerofare-ckpt-"))
        registered = spark.sparkContext.getCheckpointDir()
    return registered.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, checked through Hadoop's file system so remote stores work too."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable in Python workers (for the few jobs that run Python there).

    The package (this one unless ``package_dir`` names another) is zipped once per Spark context
    and added with ``addPyFile``, which copies it to every executor; on a cluster whose workers
    already have it installed this is harmless.
    """
    sc = spark.sparkContext
    package_dir = os.path.abspath(package_dir or os.path.dirname(os.path.abspath(__file__)))
    key = (id(sc), package_dir)
    if key in _SHIPPED:
        return
    import shutil

    name = os.path.basename(package_dir)
    staging = tempfile.mkdtemp(prefix=f"{name}-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, name), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=name)
    sc.addPyFile(archive)
    _SHIPPED.add(key)
