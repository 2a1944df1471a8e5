"""Publishing the report as messages and consuming them back, as streams.

Producer: exported report files are read as a file stream (header skipped,
files of a bounded size in all per micro-batch, read side by side), shaped into key and value bodies
and published. On a cluster with the Kafka connector the sink is topic
``result``; elsewhere it is a Parquet table with the same columns. Either way
delivery is at-least-once per micro-batch and the checkpoint records which
files were done.

Consumer: landed records are read from the earliest offset, redelivered
copies are collapsed by (topic, partition, offset) in checkpointed state,
and every micro-batch writes its accepted rows and its rejects to their own
tables, replacing that batch's earlier output if it is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.star import sales_report
from storelens.session import fresh_dir
from storelens.sources.messages import (
    RECORD_ID, TOPIC, distinct_records, encode_report, judge_records, reject_rows, typed_rows,
)
from storelens.sources.report_files import CSV_OPTIONS, REPORT_SCHEMA, write_report_csv
from storelens.streaming.runner import (
    latest_per_key, read_sink, run_available, stream_files, stream_table, write_batch,
)

CORRUPT = "_corrupt_record"
#: Bytes of report files that one micro-batch takes, about; a single larger file is taken whole.
BYTES_PER_TRIGGER = 1 << 30

DECODED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("Store", T.StringType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("Revenue", T.DoubleType()),
    T.StructField("year", T.IntegerType()), T.StructField("brand", T.StringType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("raw_value", T.BinaryType()),
])
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


# ---------------------------------------------------------------- producer

def report_file_stream(spark: SparkSession, path: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Exported report CSV files as a stream; malformed lines keep their raw text."""
    schema = T.StructType(REPORT_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    return stream_files(spark, path, schema, fmt="csv",
                        options={**CSV_OPTIONS, "maxBytesPerTrigger": str(bytes_per_trigger), "multiLine": "true", "nullValue": "\u0000",
                                 "columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def publish_batch(batch: DataFrame, batch_id: int, sink: str, rejects: str,
                  key_schema_id: int, value_schema_id: int, kafka_options: dict | None) -> None:
    """Encode one micro-batch; publish good rows and set aside unreadable lines."""
    batch = batch.persist()
    good = batch.filter(F.col(CORRUPT).isNull())
    messages = encode_report(good, key_schema_id, value_schema_id).withColumn("topic", F.lit(TOPIC))
    if kafka_options:
        messages.write.format("kafka").options(**kafka_options).save()
    else:
        write_batch(messages.select("topic", "key", "value"), sink, batch_id)
    write_batch(batch.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line")),
                rejects, batch_id)
    batch.unpersist()


def publish_report_files(spark: SparkSession, report_dir: str, sink: str, rejects: str,
                         checkpoint: str, key_schema_id: int = 1, value_schema_id: int = 2,
                         bytes_per_trigger: int = BYTES_PER_TRIGGER,
                         kafka_options: dict | None = None) -> None:
    """Stream the report files under ``report_dir`` into keyed framed-Avro messages."""
    stream = report_file_stream(spark, report_dir, bytes_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda b, i: publish_batch(b, i, sink, rejects, key_schema_id, value_schema_id,
                                   kafka_options))
    run_available(writer, checkpoint)


def report_to_messages(spark: SparkSession, root: str, key_schema_id: int = 1,
                       value_schema_id: int = 2) -> DataFrame:
    """Export the report, publish its files as messages, return the messages."""
    base = fresh_dir(spark, "report_to_messages")
    write_report_csv(sales_report(spark, root), f"{base}/report")
    publish_report_files(spark, f"{base}/report", f"{base}/messages", f"{base}/rejects",
                         f"{base}/checkpoint", key_schema_id, value_schema_id)
    return read_sink(spark, f"{base}/messages", MESSAGE_SCHEMA).select("key", "value")


# ---------------------------------------------------------------- consumer

AUDIT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])


def consume_batch(batch: DataFrame, batch_id: int, sink: str, rejects: str,
                  audit: str | None = None) -> None:
    judged = judge_records(batch).persist()
    write_batch(typed_rows(judged), sink, batch_id)
    write_batch(reject_rows(judged), rejects, batch_id)
    if audit:
        write_batch(judged.select(*RECORD_ID, F.col("reason").isNull().alias("accepted"),
                                  "reason"), audit, batch_id)
    judged.unpersist()


def consume_messages(records: DataFrame, sink: str, rejects: str, checkpoint: str,
                     audit: str | None = None) -> None:
    """Decode a record stream exactly once per offset into ``sink`` and ``rejects``.

    ``records`` is a streaming DataFrame with the Kafka source columns (a
    Kafka source started from the earliest offsets, or a landed copy).
    Deduplication state is keyed by the offset triple and checkpointed, so
    copies redelivered in later micro-batches or after a restart are dropped.
    With ``audit`` every record's topic, partition, offset and verdict is
    also written to that table.
    """
    unique = distinct_records(records.select(*RECORD_ID, "key", "value"))
    writer = unique.writeStream.outputMode("append").foreachBatch(
        lambda b, i: consume_batch(b, i, sink, rejects, audit))
    run_available(writer, checkpoint)


def message_resume(spark: SparkSession, root: str) -> DataFrame:
    """Consume the landed topic from the start and return the decoded sink."""
    base = fresh_dir(spark, "message_resume")
    consume_messages(stream_table(spark, root, "report_messages"), f"{base}/decoded",
                     f"{base}/rejects", f"{base}/checkpoint", audit=f"{base}/audit")
    return read_sink(spark, f"{base}/decoded", DECODED_SCHEMA)


TOTALS_SCHEMA = T.StructType([
    T.StructField("Store", T.StringType()), T.StructField("messages", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("revenue", T.DoubleType()),
])


def running_store_totals(records: DataFrame, sink: str, checkpoint: str) -> None:
    """Per-store running totals of decoded messages, emitted as updates."""
    decoded = typed_rows(judge_records(distinct_records(records.select(*RECORD_ID, "key", "value"))))
    totals = decoded.groupBy("Store").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.sum("Revenue").alias("revenue"))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_batch(b, sink, i))
    run_available(writer, checkpoint)


def store_message_totals(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "store_message_totals")
    running_store_totals(stream_table(spark, root, "report_messages"), f"{base}/totals",
                         f"{base}/checkpoint")
    return latest_per_key(spark, f"{base}/totals", ["Store"], TOTALS_SCHEMA)
