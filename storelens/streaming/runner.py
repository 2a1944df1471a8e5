"""Running streaming queries to completion with checkpoints and idempotent sinks.

Sources are folders of files (or a Kafka topic on a cluster that has the
connector). ``availableNow`` processes what has landed, in bounded
micro-batches, and stops; progress and state live in the checkpoint folder,
so a rerun continues where the last one committed.

Sinks written through ``foreachBatch`` tag rows with the micro-batch id and
overwrite that batch's partition, so a batch replayed after a failure
replaces its own earlier output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.session import ROCKSDB, STATE_STORE_CONF
from storelens.sources.tables import table_path, use_utc

BATCH_COLUMN = "batch_id"


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream, timestamps as UTC ``timestamp``.

    The path is a glob so that a table stored as one file or as a folder of
    part files are both picked up.
    """
    use_utc(spark)
    schema = spark.read.parquet(table_path(root, name)).schema
    return stream_files(spark, table_path(root, name) + "*", schema, max_files_per_trigger)


def stream_files(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(path)
    ntz = [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if ntz:
        df = df.withColumns({c: F.col(c).cast(T.TimestampType()) for c in ntz})
    return df


@contextmanager
def state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Streams run within keep their state in RocksDB, whatever store the session names.

    Spark's default store can't hold values and timers of one key side by side.
    """
    before = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, before)


def run_available(writer, checkpoint: str, timeout_s: float | None = None) -> None:
    """Start ``writer`` on everything available now and wait until it stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    if query.exception():
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace micro-batch ``batch_id``'s partition of the Parquet table at ``path``."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COLUMN).parquet(path))


def append_to(df: DataFrame, sink: str, checkpoint: str, output_mode: str = "append") -> None:
    """Run ``df`` to completion into a batch-tagged Parquet table at ``sink``."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch, batch_id: write_batch(batch, sink, batch_id))
    run_available(writer, checkpoint)


def read_sink(spark: SparkSession, sink: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written to a batch-tagged sink, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(
            schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())]))
    return reader.parquet(sink).drop(BATCH_COLUMN)


def latest_per_key(spark: SparkSession, sink: str, keys: list[str],
                   schema: T.StructType) -> DataFrame:
    """The last update of every key in a sink fed by an ``update``-mode query.

    Each key's row from the highest micro-batch id wins; this is how an
    upsert table reads when the sink itself only appends.
    """
    cols = [f.name for f in schema.fields]
    values = [c for c in cols if c not in keys]
    df = spark.read.schema(T.StructType(
        schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])).parquet(sink)
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values]).select(*cols)


def run_updates(df: DataFrame, keys: list[str], sink: str, checkpoint: str) -> None:
    """Run a keyed streaming aggregation in ``update`` mode into ``sink``."""
    append_to(df, sink, checkpoint, output_mode="update")


def run_complete(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Run an aggregation in ``complete`` mode; every batch rewrites the whole result."""
    append_to(df, sink, checkpoint, output_mode="complete")


def read_last_batch(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """Rows of the highest micro-batch in a sink fed by a ``complete``-mode query."""
    df = spark.read.schema(T.StructType(
        schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])).parquet(sink)
    last = df.agg(F.max(BATCH_COLUMN)).first()[0]
    return df.filter(F.col(BATCH_COLUMN) == F.lit(last)).drop(BATCH_COLUMN)
