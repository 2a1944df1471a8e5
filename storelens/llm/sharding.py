"""Shards of nearly equal size through many fixed virtual slots.

A record's hash names its slot for good. Bytes are added up per slot, and a
small versioned map says which shard holds which slot. Rebalancing edits the
map and moves whole slots; no record is hashed again.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.session import fresh_dir, stored
from storelens.sources.tables import read_table

SLOTS = 16_384
SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def rebalance(sizes: dict[int, int], shards: int, old: dict[int, int] | None = None,
              slack: float = 0.001) -> dict[int, int]:
    """Slot-to-shard map with shards of nearly equal bytes, staying close to ``old``.

    Slots without a shard go, largest first, to the emptiest shard. Then the
    fullest shard gives slots to the emptiest as long as that narrows their
    gap and the gap exceeds ``slack`` of the mean.
    """
    held: dict[int, list[tuple[int, int]]] = {s: [] for s in range(shards)}
    load = dict.fromkeys(held, 0)
    new = []
    for slot, size in sizes.items():
        shard = (old or {}).get(slot, -1)
        if shard in held:
            held[shard].append((size, slot))
            load[shard] += size
        else:
            new.append((size, slot))
    heap = [(load[s], s) for s in held]
    heapq.heapify(heap)
    for size, slot in sorted(new, reverse=True):
        _, s = heap[0]
        held[s].append((size, slot))
        load[s] += size
        heapq.heapreplace(heap, (load[s], s))
    mean = sum(load.values()) / shards
    while True:
        high, low = max(load, key=load.get), min(load, key=load.get)
        gap = load[high] - load[low]
        fits = [x for x in held[high] if 0 < x[0] < gap]
        if gap <= slack * mean or not fits:
            break
        best = min(fits, key=lambda x: abs(gap - 2 * x[0]))
        held[high].remove(best)
        held[low].append(best)
        load[high] -= best[0]
        load[low] += best[0]
    return {slot: s for s, own in held.items() for _, slot in own}


def read_map(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The latest version of the slot map below ``path``, and which shard holds each slot; version 0 is empty."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    version = max((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), default=0)
    if not version:
        return 0, {}
    return version, {r["slot"]: r["shard"] for r in spark.read.parquet(f"{path}/version={version}").collect()}


def store_map(spark: SparkSession, path: str, version: int, slots: dict[int, int]) -> DataFrame:
    """Write one version of the slot map below ``path`` and read it back."""
    spark.createDataFrame(sorted(slots.items()), "slot int, shard int").coalesce(1) \
        .write.parquet(f"{path}/version={version}")
    return spark.read.parquet(f"{path}/version={version}")


def slot_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, slot`` of every row; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32")) \
        .withColumn("slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Every row of ``docs(doc_id, text, ...)`` with its shard and its place there.

    ``map_path`` holds the versions of the slot map. The latest one is edited
    for the present sizes, so that few slots move, and stored as the next; it
    lists all slots, empty ones too. Without a path the map begins anew.
    Columns: doc_id, size, text_crc32, slot, shard, place (from 0 without
    gaps in each shard). Rows that repeat both doc_id and text share a slot.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    records = stored(slot_records(docs, slots), "slot-records")
    sums = {r["slot"]: (r["size"], r["n"]) for r in
            records.groupBy("slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    path = map_path or fresh_dir(spark, "slot-map")
    version, old = read_map(spark, path)
    chosen = store_map(spark, path, version + 1, rebalance({k: sums.get(k, (0,))[0] for k in range(slots)}, shards, old))
    rows = spark.createDataFrame([(k, v[1]) for k, v in sums.items()], "slot int, n long")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    places = chosen.join(rows, "slot").select(
        "slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("slot").orderBy("doc_id", "text_crc32")
    return records.withColumn("nth", F.row_number().over(within)).join(F.broadcast(places), "slot").select(
        "doc_id", "size", "text_crc32", "slot", "shard", (F.col("before") + F.col("nth") - 1).alias("place"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; ``slot`` is the place within the shard."""
    return shard_by_bytes(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))
