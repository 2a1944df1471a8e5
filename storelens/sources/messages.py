"""Report rows as keyed framed-Avro messages, and landed messages back to rows.

Producer side: each report row becomes a key record (``Store``) and a value
record (``Store, quantity, Revenue, year, brand``), every field as text and a
null as the empty string. Consumer side: landed records (topic, partition,
offset, key, value) are deduplicated by their offset triple, decoded, typed,
and either accepted or listed as rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.avro import decode_body, encode_record
from storelens.session import fresh_dir
from storelens.sources.tables import read_table

TOPIC = "result"
KEY_FIELDS = ["Store"]
VALUE_FIELDS = ["Store", "quantity", "Revenue", "year", "brand"]
RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]
DECODED_COLUMNS = RECORD_ID + VALUE_FIELDS


def as_text(report: DataFrame) -> DataFrame:
    """The five report fields as text: integers plain, Revenue in Java double form."""
    return report.select(*[F.col(c).cast("string").alias(c) for c in VALUE_FIELDS])


def encode_report(report: DataFrame, key_schema_id: int = 1,
                  value_schema_id: int = 2) -> DataFrame:
    """Binary ``key`` and ``value`` message bodies for every report row."""
    text = as_text(report)
    return text.select(
        encode_record(key_schema_id, F.col("Store")).alias("key"),
        encode_record(value_schema_id, *[F.col(c) for c in VALUE_FIELDS]).alias("value"))


def judge_records(records: DataFrame) -> DataFrame:
    """Decode key and value of each landed record and give the reject reason.

    ``reason`` is null for a good record, else the first of ``null_value``,
    ``bad_frame``, ``bad_value``, ``bad_key`` that applies. The decoded
    bodies come out of a one-row ``inline`` generator, which later filters
    cannot be pushed through, so each body is decoded exactly once.
    """
    decoded = records.select("*", F.inline(F.array(F.struct(
        decode_body(F.col("key"), len(KEY_FIELDS)).alias("_k"),
        decode_body(F.col("value"), len(VALUE_FIELDS)).alias("_v")))))
    k, v = F.col("_k"), F.col("_v")
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(~v["frame_ok"], "bad_frame")
              .when(~v["ok"], "bad_value")
              .when(F.col("key").isNull() | ~k["ok"], "bad_key"))
    fields = {f"v_{name}": F.when(v["ok"], v["vals"][i].cast("string"))
              for i, name in enumerate(VALUE_FIELDS)}
    return decoded.withColumns({**fields, "reason": reason}).drop("_k", "_v")


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset): redelivered copies collapse."""
    return records.dropDuplicates(RECORD_ID)


def typed_rows(judged: DataFrame) -> DataFrame:
    """Accepted records as typed report rows; empty or unparsable numbers are null."""
    return judged.filter(F.col("reason").isNull()).select(
        "topic", "kafka_partition", "kafka_offset",
        F.col("v_Store").alias("Store"),
        F.col("v_quantity").try_cast("int").alias("quantity"),
        F.col("v_Revenue").try_cast("double").alias("Revenue"),
        F.col("v_year").try_cast("int").alias("year"),
        F.col("v_brand").alias("brand"))


def reject_rows(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select(
        *RECORD_ID, "reason", F.col("value").alias("raw_value"))


def decode_messages(records: DataFrame) -> DataFrame:
    return typed_rows(judge_records(distinct_records(records)))


def message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Landed topic records back to typed report rows, one per offset."""
    return decode_messages(read_table(spark, root, "report_messages"))


def divert_rejects(records: DataFrame, good_path: str, rejects_path: str) -> DataFrame:
    """Write decoded records to one table and rejected ones to another, replacing both; return the rejects."""
    judged = judge_records(distinct_records(records))
    typed_rows(judged).write.mode("overwrite").parquet(good_path)
    rejects = reject_rows(judged)
    rejects.write.mode("overwrite").parquet(rejects_path)
    return records.sparkSession.read.schema(rejects.schema).parquet(rejects_path)


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed records that cannot be decoded, once per offset, with the reason; the others go on to their own table."""
    base = fresh_dir(spark, "message_rejects")
    return divert_rejects(read_table(spark, root, "report_messages"), f"{base}/decoded", f"{base}/rejects")


def write_audit_log(records: DataFrame, path: str) -> DataFrame:
    """Log every landed record with its topic, partition, offset and reject reason at ``path``; return the log."""
    log = judge_records(records.select(*RECORD_ID, "key", "value")).select(*RECORD_ID, "reason")
    log.write.mode("overwrite").parquet(path)
    return records.sparkSession.read.schema(log.schema).parquet(path)


def audit(log: DataFrame) -> DataFrame:
    """Per topic partition of an audit log: records, distinct offsets, offset range, redeliveries, rejects."""
    return log.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("kafka_offset").alias("offsets"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("kafka_offset")))
        .alias("rejected"),
    ).select("topic", "kafka_partition", "records", "offsets", "first_offset", "last_offset",
             (F.col("records") - F.col("offsets")).alias("redelivered"), "rejected")


def message_audit(spark: SparkSession, root: str) -> DataFrame:
    """Log all landed records and sum the log up per partition."""
    log = write_audit_log(read_table(spark, root, "report_messages"), f"{fresh_dir(spark, 'message_audit')}/log")
    return audit(log)
