"""Session settings, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CODE_LIMIT = "spark.sql.codegen.hugeMethodLimit"
# Bytes of a generated method above which the JVM interprets it instead of compiling it.
COMPILED_BYTES = "8000"
# Largest side, in rows, that a join broadcasts after counting it.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(master: str | None = None, app: str = "ledgerflow",
                  shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs rely on: UTC wall clock, AQE, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    When the session has none and runs in local mode, a fresh local folder is
    set; a cluster session without ``spark.checkpoint.dir`` is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if re.fullmatch(r"local(\[[^]]*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


# Folders handed out by this process.
_work_dirs: list[str] = []


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one job's tables."""
    root = checkpoint_root(spark)
    _work_dirs.append(os.path.join(root, "ledgerflow", f"{label}-{uuid.uuid4().hex}"))
    return _work_dirs[-1]


def release(spark: SparkSession) -> None:
    """Remove the intermediate tables that this process wrote; results that still read them must be stored first."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    while _work_dirs:
        path = jvm.org.apache.hadoop.fs.Path(_work_dirs.pop())
        path.getFileSystem(conf).delete(path, True)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str, default: str) -> Iterator[None]:
    before = spark.conf.get(key, default)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _shuffle_files_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark remove the shuffle files of the queries run inside as soon as they end."""
    return _setting(spark, SHUFFLE_CLEANUP, "true", "false")


def small_methods(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark split the code of long expressions, so that the JVM compiles all of it."""
    return _setting(spark, CODE_LIMIT, COMPILED_BYTES, "65535")


def materialize(df: DataFrame, label: str = "stage", partition_by: list[str] | None = None,
                order: list[str] | None = None) -> DataFrame:
    """Cut lineage by writing df as Parquet below the shared checkpoint folder.

    Used for intermediates that several branches of a plan read, so the
    expensive part (parsing block bodies) runs once. Reading back from
    Parquet keeps column pruning and gives the optimizer real sizes.
    ``order`` range-partitions the rows first, so each task writes a narrow
    key range (few files per partition folder, even for a hot key);
    ``partition_by`` writes one folder per value, which readers prune.
    """
    path = work_dir(df.sparkSession, label)
    if order:
        df = df.repartitionByRange(*order)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _shuffle_files_removed(df.sparkSession):
        writer.parquet(path)
    # With the schema at hand, no file is opened to infer it, and there may be none.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark df for broadcast only after counting it; larger sides are shuffled."""
    if df.count() <= limit:
        return F.broadcast(df)
    return df
