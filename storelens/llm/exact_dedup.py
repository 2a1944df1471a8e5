"""Exact duplicates through an extendible-hash index kept on shared files.

Every text is hashed; a directory over the hashes' leading bits names the
bucket that holds each range of hashes. Buckets that would hold too much are
split, and the directory doubles when a bucket is already as deep as it. One
task owns a bucket: it chains the texts that share a hash and compares their
bytes, so a collision never merges two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.chosen_rows import keep_rows
from storelens.session import fresh_dir, stored
from storelens.sources.tables import read_table

BUCKET_BYTES = 16 << 20
#: The directory stops doubling at 2**16 entries, so it always fits the driver.
MAX_DEPTH = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with only A-Z lower-cased; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def split_buckets(load: dict[int, int], capacity: int = BUCKET_BYTES) -> list[int]:
    """The directory: for each value of its leading bits, the number of its bucket.

    ``load``: bytes by the hash's first MAX_DEPTH bits.
    """
    sums = [load.get(i, 0) for i in range(1 << MAX_DEPTH)]
    levels = [sums]
    while len(levels[-1]) > 1:
        levels.append([a + b for a, b in zip(levels[-1][::2], levels[-1][1::2])])
    levels.reverse()
    directory, depth, buckets = [0], 0, [(0, 0)]  # a bucket: its depth and leading bits
    full = [0]
    while full:
        b = full.pop()
        own, bits = buckets[b]
        if levels[own][bits] <= capacity or own == MAX_DEPTH:
            continue
        if own == depth:
            directory = [x for x in directory for _ in (0, 1)]
            depth += 1
        buckets[b] = (own + 1, 2 * bits)
        buckets.append((own + 1, 2 * bits + 1))
        span = 1 << (depth - own - 1)
        directory[(2 * bits + 1) * span:(2 * bits + 2) * span] = [len(buckets) - 1] * span
        full += [b, len(buckets) - 1]
    return directory


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for equal texts of a batch, so that a frequent text is sent once per batch."""
    for batch in batches:
        if batch.num_rows:
            merged = pa.Table.from_batches([batch]).group_by(["bucket", "hash", "body"]).aggregate(
                [("keep_id", "max"), ("copies", "sum")])
            merged = merged.select(["bucket", "hash", "body", "keep_id_max", "copies_sum"])
            yield from merged.rename_columns(["bucket", "hash", "body", "keep_id", "copies"]).to_batches()


def build_index(docs: DataFrame, keys: DataFrame, path: str) -> DataFrame:
    """Write the index of all distinct texts of ``docs`` to ``path`` and return it.

    ``path/directory`` maps leading hash bits to buckets, and
    ``path/buckets/bucket=N`` holds a row per distinct text: its hash, bytes,
    SHA-256, largest doc_id and number of rows.
    """
    spark = docs.sparkSession
    sizes = keys.groupBy("hash").agg(F.max("bytes").alias("bytes"))
    load = sizes.groupBy(F.shiftrightunsigned("hash", 64 - MAX_DEPTH).alias("bits")).agg(F.sum("bytes").alias("bytes"))
    directory = split_buckets({r["bits"]: r["bytes"] for r in load.collect()})
    spread = (1 << MAX_DEPTH) // len(directory)
    entries = spark.createDataFrame(
        [(i, b) for i, b in enumerate(directory)], "entry int, bucket int")
    entries.write.parquet(f"{path}/directory")
    texts = docs.select(F.col("doc_id").alias("keep_id"), normalised(F.col("text")).alias("body"))
    texts = texts.withColumn("hash", F.xxhash64("body")).withColumn(
        "entry", F.shiftrightunsigned(F.shiftrightunsigned("hash", 64 - MAX_DEPTH), spread.bit_length() - 1).cast("int"))
    texts = texts.join(F.broadcast(entries), "entry").select(
        "bucket", "hash", "body", "keep_id", F.lit(1).cast("long").alias("copies"))
    owned = texts.mapInArrow(_merge_copies, texts.schema).repartitionById(max(directory) + 1, "bucket")
    chains = owned.groupBy("bucket", "hash", "body").agg(
        F.max("keep_id").alias("keep_id"), F.sum("copies").alias("copies"))
    chains = chains.withColumn("text_sha256", F.sha2("body", 256))
    chains.write.partitionBy("bucket").parquet(f"{path}/buckets")
    return spark.read.schema(chains.schema).parquet(f"{path}/buckets")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs(doc_id, text, ...)``: which row of its equal texts stays.

    Texts are equal when they match after lower-casing A-Z; null counts as
    empty. The largest doc_id stays. Rows that repeat a doc_id share its
    verdict; a null doc_id stays only if its text has no other.
    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    body = normalised(F.col("text"))
    keys = docs.select("doc_id", body.alias("body")).select(
        "doc_id", F.xxhash64("body").alias("hash"), F.sha2("body", 256).alias("text_sha256"),
        F.octet_length("body").cast("long").alias("bytes"))
    keys = stored(keys, "text-keys")
    index = build_index(docs, keys, fresh_dir(docs.sparkSession, "text-index"))
    groups = index.select("hash", "text_sha256", "keep_id", F.col("copies").alias("group_size"))
    return keys.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    kept = exact_duplicates(docs).where("kept").select("doc_id", "text_sha256")
    return keep_rows(docs, kept, F.sha2(normalised(F.col("text")), 256))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, root, "documents"))
