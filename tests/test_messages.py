"""Framed-Avro messages: golden bytes, decode and rejects, streams and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from storelens.sources import messages as M
from storelens.sources.tables import read_table
from storelens.streaming import messages as S
from tests.oracle import assert_same_bag, spark_rows


def test_golden_bodies(spark):
    rows = spark.createDataFrame(
        [("able", 2, 10.5, 2000, None), ("é", None, None, None, ""), ("x" * 64, 1, 1.0, 1, "b")],
        "Store string, quantity int, Revenue double, year int, brand string")
    enc = M.encode_report(rows, 7, 9).collect()
    assert enc[0].key.hex() == "00" + "00000007" + "0861626c65"
    assert enc[0].value.hex() == "00" + "00000009" + "0861626c6502320831302e35083230303000"
    assert enc[1].key.hex().endswith("04c3a9")
    assert enc[2].key.hex()[10:14] == "8001"


def test_decode_round_trip_and_rejects(spark):
    report = spark.createDataFrame(
        [("able", 2, 10.5, 2000, "b1"), (None, None, None, None, None), ("é", 3, 1.5e7, 2001, "x")],
        "Store string, quantity int, Revenue double, year int, brand string")
    good = M.encode_report(report).withColumns(
        {"topic": F.lit("result"), "kafka_partition": F.lit(0),
         "kafka_offset": F.monotonically_increasing_id()})
    # made-up damaged records: a truncated value, a bad magic byte, a null value, a bad key
    bad = spark.createDataFrame(
        [("result", 0, 100, bytearray(b"\x00\x00\x00\x00\x01\x02a"), bytearray(b"\x00\x00\x00\x00\x02\x08ab")),
         ("result", 0, 101, bytearray(b"\x00\x00\x00\x00\x01\x02a"), bytearray(b"\x01\x00\x00\x00\x02\x02a\x02b\x02c\x02d\x02e")),
         ("result", 0, 102, bytearray(b"\x00\x00\x00\x00\x01\x02a"), None),
         ("result", 0, 103, bytearray(b"\x00\x00"), bytearray(b"\x00\x00\x00\x00\x02\x02a\x02b\x02c\x02d\x02e"))],
        "topic string, kafka_partition int, kafka_offset bigint, key binary, value binary")
    records = good.select("topic", "kafka_partition", "kafka_offset", "key", "value").union(bad)
    records = records.union(records.filter("kafka_offset = 0"))  # a redelivered copy
    decoded = M.decode_messages(records)
    assert_same_bag([tuple(r)[3:] for r in decoded.collect()],
                    [("able", 2, 10.5, 2000, "b1"), ("", None, None, None, ""),
                     ("é", 3, 1.5e7, 2001, "x")])
    rejects = {r.kafka_offset: r.reason for r in
               M.reject_rows(M.judge_records(M.distinct_records(records))).collect()}
    assert rejects == {100: "bad_value", 101: "bad_frame", 102: "null_value", 103: "bad_key"}


def test_decode_and_rejects_split_every_offset(spark, sf001, odd):
    for root in (sf001, odd):
        d = M.message_decode(spark, root).select(*M.RECORD_ID)
        r = M.message_rejects(spark, root).select(*M.RECORD_ID)
        raw = read_table(spark, root, "report_messages").select(*M.RECORD_ID).distinct()
        assert d.intersect(r).count() == 0
        assert_same_bag(spark_rows(d.union(r)), spark_rows(raw))
        audit = M.message_audit(spark, root).collect()
        assert sum(a.offsets for a in audit) == raw.count()
        assert sum(a.rejected for a in audit) == r.count()


def test_resume_after_restarts_is_exactly_once(spark, sf001):
    base = tempfile.mkdtemp(prefix="storelens-test-")
    land = os.path.join(base, "landed")
    records = read_table(spark, sf001, "report_messages")
    parts = records.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts):
        # land one more slice, then run the consumer again from its checkpoint
        part.write.mode("append").parquet(land)
        stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 2).parquet(land)
        S.consume_messages(stream, f"{base}/out", f"{base}/rej", f"{base}/cp", f"{base}/audit")
    got = S.read_sink(spark, f"{base}/out", S.DECODED_SCHEMA)
    assert_same_bag(spark_rows(got), spark_rows(M.message_decode(spark, sf001)))
    rej = S.read_sink(spark, f"{base}/rej", S.REJECT_SCHEMA)
    assert rej.count() == M.message_rejects(spark, sf001).count()
    audit = S.read_sink(spark, f"{base}/audit", S.AUDIT_SCHEMA)
    assert audit.count() == records.select(*M.RECORD_ID).distinct().count()
    assert audit.filter("accepted").count() == got.count()
