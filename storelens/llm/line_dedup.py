"""Lines that many documents share, kept in one document only.

Lines are counted by a 128-bit hash. Those that more than one document holds go
into an index on shared files: shards of a minimal perfect hash function, which
gives every line of the shard its own place in dense arrays of fingerprints,
document counts and last holders. Documents are then read once more and look
their lines up in the arrays; no table of lines is joined.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.word_hashes import mix
from storelens.session import fresh_dir
from storelens.sources.tables import read_table

#: Lines are looked at from this many characters on, and dropped when so many documents hold them.
MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
#: Lines that one shard of the index holds on average.
SHARD_LINES = 1 << 20
#: Shards that a task keeps in memory (about 25 MB each), and bytes of text it looks up together.
SHARDS_HELD = 8
TEXT_BYTES = 1 << 26
#: Different lines that a task adds up before it passes their counts on.
COUNTED_AT_ONCE = 500_000

INDEX = "shard long, levels array<long>, bits binary, fingerprints binary, counts binary, holders binary"


def line_keys(text: bytes | None, min_characters: int) -> tuple[list[bytes], list[bytes | None]]:
    """Lines of a text and the hash of each: without white space at its ends, A-Z lower-cased; None if too short."""
    lines, hashes = (text or b"").split(b"\n"), []
    for line in lines:
        key = line.strip().lower()
        # A character takes one to four bytes.
        long = len(key) >= min_characters and (
            len(key) >= 4 * min_characters or len(key.decode(errors="replace")) >= min_characters)
        hashes.append(xxhash.xxh3_128_digest(key) if long else None)
    return lines, hashes


def _halves(hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(hashes), dtype="<u8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


def count_lines(docs: DataFrame, min_characters: int) -> DataFrame:
    """``low, high, docs, holder``: for each line's hash how many documents hold it, and the largest doc_id of them."""

    def batch_of(found: dict[bytes, list[int]]) -> pa.RecordBatch:
        low, high = _halves(list(found))
        n, holder = np.array(list(found.values()), dtype=np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), pa.array(n), pa.array(holder)],
                                          ["low", "high", "docs", "holder"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for key in set(line_keys(text.as_py(), min_characters)[1]) - {None}:
                    known = found.setdefault(key, [0, doc_id])
                    known[0] += 1
                    known[1] = max(known[1], doc_id)
                if len(found) > COUNTED_AT_ONCE:
                    yield batch_of(found)
                    found = {}
        yield batch_of(found)

    return docs.mapInArrow(count, "low long, high long, docs long, holder long").groupBy("low", "high").agg(
        F.sum("docs").alias("docs"), F.max("holder").alias("holder"))


def _places(low: np.ndarray, high: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bit of each hash on a level of the perfect hash function."""
    return mix(low + np.uint64(level + 1) * (high | np.uint64(1))) % np.uint64(size)


class Shard:
    """A minimal perfect hash function over some hashes, and the arrays that it leads into.

    A hash sets its bit on the first level where no other one wants the same
    bit. The number of bits set before it is its place in the arrays.
    """

    def __init__(self, levels: list[int], bits: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, holders: np.ndarray):
        self.levels, self.bits = levels, bits
        self.fingerprints, self.counts, self.holders = fingerprints, counts, holders
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, low: np.ndarray, high: np.ndarray, counts: np.ndarray, holders: np.ndarray) -> Shard:
        levels, bits, rest = [], [], np.arange(len(low))
        while len(rest):
            size = 64 * (len(rest) // 32 + 1)
            at = _places(low[rest], high[rest], len(levels), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(size)
            bits.append(np.packbits(alone, bitorder="little").view("<u8"))
            rest = rest[~alone[at]]
        shard = cls(levels, np.concatenate([np.zeros(0, "<u8"), *bits]), high, counts, holders)
        order = np.argsort(shard.places(low, high))
        return cls(levels, shard.bits, high[order], counts[order], holders[order])

    def places(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of each hash; one that the shard wasn't built from gets -1 or another's place."""
        found, rest, start = np.full(len(low), -1, dtype=np.int64), np.arange(len(low)), 0
        for level, size in enumerate(self.levels):
            at = _places(low[rest], high[rest], level, size) + np.uint64(start)
            word, bit = self.bits[at >> np.uint64(6)], np.uint64(1) << (at & np.uint64(63))
            hit = word & bit != 0
            found[rest[hit]] = (self.before[at >> np.uint64(6)] + np.bitwise_count(word & (bit - np.uint64(1))))[hit]
            rest, start = rest[~hit], start + size
        return found

    def look_up(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents with each line and the last of them; 0 documents for lines that aren't in the index."""
        at = self.places(low, high)
        known = at >= 0
        known[known] = self.fingerprints[at[known]] == high[known]
        counts, holders = np.zeros(len(low), dtype=np.int64), np.zeros(len(low), dtype=np.int64)
        counts[known], holders[known] = self.counts[at[known]], self.holders[at[known]]
        return counts, holders


class LineIndex:
    """Shards of an index on shared files, read when they are asked for."""

    def __init__(self, path: str, shards: int):
        self.path, self.shards, self.held = path, shards, OrderedDict()

    @classmethod
    def build(cls, docs: DataFrame, path: str, min_characters: int) -> LineIndex:
        """Write the index of all lines that two or more of ``docs`` share to ``path``."""
        lines = count_lines(docs, min_characters).where("docs > 1").persist()
        shards = lines.count() // SHARD_LINES + 1

        def pack(shard: pa.Table) -> pa.Table:
            low, high = (shard[c].to_numpy().view(np.uint64) for c in ("low", "high"))
            made = Shard.build(low, high, shard["docs"].to_numpy(), shard["holder"].to_numpy())
            return pa.table({"shard": [shard["shard"][0].as_py()], "levels": [made.levels],
                             **{c: pa.array([getattr(made, c).tobytes()], pa.binary())
                                for c in ("bits", "fingerprints", "counts", "holders")}})

        lines = lines.withColumn("shard", F.pmod("low", F.lit(shards)))
        lines.groupBy("shard").applyInArrow(pack, INDEX).write.partitionBy("shard").parquet(path)
        lines.unpersist()
        return cls(path, shards)

    def _shard(self, k: int) -> Shard | None:
        if k not in self.held:
            while len(self.held) >= SHARDS_HELD:
                self.held.popitem(last=False)
            files, folder = FileSystem.from_uri(f"{self.path}/shard={k}")
            self.held[k] = None
            if files.get_file_info(folder).type == FileType.Directory:  # a shard without lines has no folder
                row = pq.read_table(folder, filesystem=files, partitioning=None).to_pylist()[0]
                self.held[k] = Shard(row["levels"], np.frombuffer(row["bits"], "<u8"), np.frombuffer(row["fingerprints"], "<u8"),
                                     np.frombuffer(row["counts"], np.int64), np.frombuffer(row["holders"], np.int64))
        self.held.move_to_end(k)
        return self.held[k]

    def look_up(self, hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Documents with each line, at least 2 or else 0, and the last of them; each shard is read once."""
        low, high = _halves(hashes)
        counts, holders = np.zeros(len(low), dtype=np.int64), np.zeros(len(low), dtype=np.int64)
        owner = low.view(np.int64) % self.shards
        order = np.argsort(owner, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            shard = self._shard(int(owner[rows[0]])) if len(rows) else None
            if shard:
                counts[rows], holders[rows] = shard.look_up(low[rows], high[rows])
        return counts, holders


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Texts of ``docs(doc_id, text, ...)`` without the lines that ``min_documents`` or more of them share.

    Such a line stays, each time it occurs, in the largest doc_id that holds it.
    Lines are alike without the ASCII white space at their ends and after
    lower-casing A-Z; shorter ones than ``min_characters`` always stay.
    A null or empty text is one empty line. Every row counts as a document, so
    rows that repeat a doc_id keep or lose a line together; a null doc_id comes
    before all others. ``min_documents`` is 2 or more.
    Columns: doc_id, n_lines (before), n_dropped, kept (binary; the lines left).
    """
    least = -2**63
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    index = LineIndex.build(docs, f"{fresh_dir(docs.sparkSession, 'line-index')}/shards", min_characters)

    def drop(rows: list[tuple[int, list[bytes], list[bytes | None]]]) -> pa.RecordBatch:
        counts, holders = index.look_up([h for _, _, hashes in rows for h in hashes if h])
        shared, at, kept = (counts >= min_documents).tolist(), 0, []
        holders = holders.tolist()
        for doc_id, lines, hashes in rows:
            left = []
            for line, h in zip(lines, hashes):
                if h is None:
                    left.append(line)
                else:
                    if not shared[at] or holders[at] == doc_id:
                        left.append(line)
                    at += 1
            kept.append((doc_id, len(lines), len(lines) - len(left), b"\n".join(left)))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*kept), [pa.int64(), pa.int64(), pa.int64(), pa.binary()])],
            ["doc_id", "n_lines", "n_dropped", "kept"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                rows.append((doc_id, *line_keys(text, min_characters)))
                size += len(text or b"")
                if size > TEXT_BYTES:
                    yield drop(rows)
                    rows, size = [], 0
        if rows:
            yield drop(rows)

    return docs.mapInArrow(read, "doc_id long, n_lines long, n_dropped long, kept binary").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(least)))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without shared lines."""
    return drop_shared_lines(read_table(spark, root, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
