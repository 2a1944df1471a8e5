"""Best-fit packing of token pieces into sequences of fixed capacity.

Only lengths matter for the packing, and there are no more lengths than the
capacity, so the plan is made from the counts of each length. Items above a
third of the capacity come first, at most two to a sequence: each is matched
with the longest that still fits beside it. The smaller ones then go, longest
first, where the tightest gap is. Spark numbers the pieces of each length and
looks up where the plan puts that number.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.word_tokens import WordEncoder, load_tokenizer
from storelens.session import stored
from storelens.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
#: Pieces of one length are numbered in so many independent groups.
SALTS = 256


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each text and a final END_ID, cut where longer than ``capacity``.

    Returns a row per piece: doc_id, piece (from 0), start, length, ids_crc32.
    Null and empty texts give one piece that holds END_ID alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(load_tokenizer(tokenizer), keeps_spaces=False)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids, bounds = encoder.encode(part["text"])
                rows = []
                for doc, a, b in zip(part["doc_id"].to_pylist(), bounds[:-1], bounds[1:]):
                    whole = ids[a:b].tobytes() + end
                    for i, at in enumerate(range(0, len(whole), 4 * capacity)):
                        one = whole[at:at + 4 * capacity]
                        rows.append((doc, i, at // 4, len(one) // 4, zlib.crc32(one)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int32() if k == 1 else pa.int64()) for k, x in enumerate(zip(*rows))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, last, sequence, each, offset).

    Of that length, pieces number ``first`` to ``last`` go ``each`` to a
    sequence, from ``sequence`` on, starting at ``offset`` there.
    """
    runs: list[tuple[int, int, int, int, int, int]] = []
    placed = dict.fromkeys(counts, 0)
    left = dict(counts)
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, number)
    sequences = 0

    def put(length: int, at: int, each: int, pieces: int, offset: int) -> None:
        runs.append((length, placed[length], placed[length] + pieces - 1, at, each, offset))
        placed[length] += pieces
        left[length] -= pieces

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for a in large:
        while left[a]:
            b = next((n for n in large if n <= capacity - a and left[n] > (n == a)), 0)
            bins = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
            put(a, sequences, 1, bins, 0)
            if b:
                put(b, sequences, 1, bins, a)
            if a + b < capacity:
                gaps.setdefault(capacity - a - b, []).append((sequences, bins))
            sequences += bins
    small = sorted((n for n in counts if 3 * n <= capacity), reverse=True)
    for n in small:
        rooms = sorted(g for g in gaps if gaps[g])
        while left[n]:
            while rooms and (rooms[0] < n or not gaps.get(rooms[0])):
                heapq.heappop(rooms)
            if rooms:
                room = rooms[0]
                at, bins = gaps[room].pop()
            else:
                room, at, bins = capacity, sequences, -(-left[n] // (capacity // n))
                sequences += bins
            each = room // n
            full = min(bins, left[n] // each)
            if full:
                put(n, at, each, full * each, capacity - room)
                gaps.setdefault(room - each * n, []).append((at, full))
            if full < bins:
                rest = left[n]
                if rest:
                    put(n, at + full, rest, rest, capacity - room)
                    gaps.setdefault(room - rest * n, []).append((at + full, 1))
                if bins - full - bool(rest):
                    gaps.setdefault(room, []).append((at + full + bool(rest), bins - full - bool(rest)))
        gaps.pop(0, None)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces(doc_id, piece, length, ...)`` with sequence_id and offset added.

    Every length must be between 1 and ``capacity``. Pieces of one sequence
    lie side by side from offset 0 without gaps. Equal pieces are
    interchangeable; an empty table gives no rows.
    """
    spark = pieces.sparkSession
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")
    pieces = stored(pieces.withColumn("salt", salt), "token-pieces")
    counts = pieces.groupBy("length", "salt").count()
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(plan_sequences(lengths, capacity),
                                 "length long, first long, last long, sequence long, each long, at long")
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    # A group of numbered pieces meets only the runs that its numbers fall into.
    group = starts.join(counts, ["length", "salt"]).join(runs, "length").where(
        "last >= before and first < before + count")
    group = group.groupBy("length", "salt", "before").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "sequence", "each", "at"))).alias("runs"))
    nth = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    placed = pieces.withColumn("nth", nth).join(group, ["length", "salt"]).withColumn(
        "nth", F.col("nth") + F.col("before"))
    placed = placed.withColumn("run", F.filter("runs", lambda r: (r["first"] <= F.col("nth")) & (r["last"] >= F.col("nth")))[0])
    rank = F.col("nth") - F.col("run.first")
    return placed.withColumns({
        "sequence_id": F.col("run.sequence") + F.floor(rank / F.col("run.each")),
        "offset": F.col("run.at") + F.pmod(rank, F.col("run.each")) * F.col("length"),
    }).drop("salt", "nth", "before", "runs", "run")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """All texts of ``docs(doc_id, text, ...)`` as packed token pieces."""
    return pack_pieces(token_pieces(docs, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens of the lower-casing word vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), path)
