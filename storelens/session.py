"""Session construction and shared work folders.

Jobs that cut lineage (graph loops) or keep durable state (streams, published
batches) need a folder every executor can reach. On a cluster that folder is
named by ``spark.checkpoint.dir``; this module reads it from the session and
only invents a scratch folder when the session runs in local mode and the
setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "storelens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE is on so shuffles coalesce and skewed joins split at run time; the
    session time zone is UTC because every timestamp in the data is UTC wall
    clock; the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (deduplication keys, open windows, per-member
        # state) lives in RocksDB on local disk and is checkpointed, so it is
        # not bounded by executor heap.
        STATE_STORE_CONF: ROCKSDB,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a fresh scratch folder for this process; a cluster
    session without it is an error, because a machine-local folder would lose
    data when an executor goes away.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="storelens-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return root.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared root and return it."""
    root = shared_root(spark)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def checkpointed(df):
    """``df`` written to the checkpoint folder and read back from there.

    The input is cached while the checkpoint is written (otherwise Spark
    computes it twice, once to count and once to write) and released
    afterwards, so nothing stays in memory; the result's plan is a scan of
    the written files, whatever lineage ``df`` had.
    """
    enable_checkpoints(df.sparkSession)
    cached = df.persist()
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of ``name``."""
    path = f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none if there is no such folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def stored(df, name: str):
    """``df`` written once as Parquet under the shared root and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before. The folder goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
