"""Language-model scores from a log-frequency Bloom filter.

Counts of words and of pairs of neighbours are quantised on a logarithmic scale,
and an n-gram of level q is put into one Bloom filter q times, once for each
level up to its own. A worker reads a count back by asking for level 1, 2 and so
on until the filter says no. The filter grows with the corpus and is far smaller
than a table of the n-grams. Tasks build its segments side by side on shared
files, from which every worker reads the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.word_hashes import BASE, chain, hash_words, mix, slices
from storelens.session import fresh_dir, stored
from storelens.sources.tables import read_table

#: Each level stands for a count so many times the one before.
RATIO = 1.5
#: Filter bits for each entry, and bits set by it, all in one 64-bit word: about one absent entry in 150 seems present.
ENTRY_BITS = 16
PROBES = 4
#: Exact counts of the most frequent words, up to so many, are held by every worker; the rest are joined.
HELD_WORDS = 1_000_000
#: N-grams that a task adds up before it passes their counts on.
COUNTED_AT_ONCE = 2_000_000
#: 64-bit words in a part of the filter, which one task fills.
SEGMENT_WORDS = 1 << 17
#: Words of weight that the single-word estimate has beside a pair's count.
PAIR_WEIGHT = 20.0
END = np.uint64(0x5EED0F7E57)
LEVEL_STEP = 0xD1B54A32D192ED03

_read: dict[str, np.ndarray] = {}


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows that the model doesn't learn from: a seventh of them, by their id."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(7)) == 2


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("binary").alias("text"))


def _with_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text begins."""
    hashes, starts = hash_words(data, bounds)
    return np.insert(hashes, starts[1:], END), starts + np.arange(len(starts))


def _pairs(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of pairs of neighbours in one text, and the place of each second one."""
    use = np.ones(max(0, len(tokens) - 1), dtype=bool)
    use[starts[1:-1] - 1] = False
    at = np.flatnonzero(use)
    return mix(tokens[at] * np.uint64(BASE) + tokens[at + 1]), at + 1


def count_ngrams(docs: DataFrame, pairs: bool = False) -> DataFrame:
    """``gram, n`` over all texts: words and ends, or pairs of neighbours among them."""

    def added(grams: list[np.ndarray]) -> pa.RecordBatch:
        kinds, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, size = [], 0
        for batch in batches:
            for _, _, data, bounds in slices(batch["text"]):
                more, starts = _with_ends(data, bounds)
                grams.append(_pairs(more, starts)[0] if pairs else more)
                size += len(grams[-1])
                if size > COUNTED_AT_ONCE:
                    yield added(grams)
                    grams, size = [], 0
        yield added(grams)

    return _texts(docs).where("not held_out").select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))


def _segment(grams: np.ndarray, segments: int) -> np.ndarray:
    """The part of the filter that holds a gram, in the order of the grams."""
    return (grams >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)


def _probes(grams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where grams stand at a level: a 64-bit word of their segment, and the bits they set there."""
    h = mix(grams + np.uint64(level * LEVEL_STEP % 2**64))
    bits = np.uint64(1) << (h & np.uint64(63))
    for i in range(1, PROBES):
        bits |= np.uint64(1) << (h >> np.uint64(6 * i) & np.uint64(63))
    return h >> np.uint64(64 - 17), bits


def build_filter(counts: DataFrame) -> tuple[str, int]:
    """Folder and number of the filter's segments for ``counts(gram, n)``; their number follows that of the entries.

    Each segment is filled by one task and written to the shared folder.
    """
    spark = counts.sparkSession
    level = (F.floor(F.log("n") / float(np.log(RATIO)) + 1e-9) + 1).cast("int")
    levels = stored(counts.select("gram", level.alias("level")), "gram-levels")
    entries = levels.agg(F.sum("level")).first()[0] or 0
    segments = max(1, -(-entries * ENTRY_BITS // (64 * SEGMENT_WORDS)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, filled = None, np.zeros(SEGMENT_WORDS, dtype=np.uint64)
        for batch in batches:
            grams, levels = batch["gram"].to_numpy().view(np.uint64), batch["level"].to_numpy()
            for level in range(1, max(levels, default=0) + 1):
                np.bitwise_or.at(filled, *_probes(grams[levels >= level], level))
            if len(grams):
                segment = int(_segment(grams[:1], segments)[0])
        if segment is not None:
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([filled.tobytes()], pa.binary())],
                                             ["segment", "bits"])

    segment = F.shiftright(F.shiftrightunsigned("gram", 32) * segments, 32).cast("int")
    path = f"{fresh_dir(spark, 'gram-filter')}/segments"
    levels.repartitionById(segments, segment).mapInArrow(fill, "segment int, bits binary").write.parquet(path)
    return path, segments


def read_filter(path: str, segments: int) -> np.ndarray:
    """The whole filter from its shared files; a worker keeps the last one it read."""
    if path not in _read:
        _read.clear()
        whole = np.zeros(segments * SEGMENT_WORDS, dtype=np.uint64)
        files, folder = FileSystem.from_uri(path)
        for info in files.get_file_info(FileSelector(folder)):
            if info.base_name.endswith(".parquet"):
                for batch in pq.ParquetFile(files.open_input_file(info.path)).iter_batches(16):
                    for k, bits in zip(batch["segment"].to_pylist(), batch["bits"]):
                        whole[k * SEGMENT_WORDS:(k + 1) * SEGMENT_WORDS] = np.frombuffer(bits.as_buffer(), dtype=np.uint64)
        _read[path] = whole
    return _read[path]


def read_counts(filled: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The count that the filter holds for each gram, 0 if none: the middle of its level.

    Sorted grams are read fastest, as neighbours lie in the same segment.
    """
    levels = np.zeros(len(grams), dtype=np.int64)
    start = _segment(grams, len(filled) // SEGMENT_WORDS) * np.uint64(SEGMENT_WORDS)
    asked, level = np.arange(len(grams)), 0
    while len(asked):
        level += 1
        at, bits = _probes(grams, level)
        hit = filled[start + at] & bits == bits
        asked, grams, start = asked[hit], grams[hit], start[hit]
        levels[asked] = level
    low = np.ceil(RATIO ** (levels - 1.0) - 1e-6)
    high = np.maximum(low, np.ceil(RATIO ** levels - 1e-6) - 1)
    return np.where(levels > 0, (low + high) / 2, 0.0)


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs(doc_id, text, ...)`` that aren't held out, and score every row.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score
    (single words with one added to each count, exactly) and score (the
    model's log10 probability of the text). A null text is empty: only its
    end is scored. Without any training rows every token counts as unseen.
    """
    spark = docs.sparkSession
    words = stored(count_ngrams(docs), "word-counts")
    total, kinds, once, twice = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1),
                                          F.count_if(F.col("n") == 2)).first()
    # Frequencies of counts are few; they say from which count on the words are few enough to hold.
    most, held = 0, 2**62
    for r in words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        most += r["words"]
        if most > HELD_WORDS:
            break
        held = r["n"]
    table = words.where(F.col("n") >= held).toArrow()
    grams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    grams, counts = grams[order], table["n"].to_numpy()[order]
    path, segments = build_filter(words.unionByName(count_ngrams(docs, pairs=True)))
    shared = spark.sparkContext.broadcast((grams, counts))
    discount = once / (once + 2 * twice) if once else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (held_grams, held_counts), bits = shared.value, read_filter(path, segments)
        task, row = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for first, end, data, bounds in slices(batch["text"]):
                tokens, starts = _with_ends(data, bounds)
                kind, which = np.unique(tokens, return_inverse=True)
                # The model: discounted single words, then pairs on top of them.
                n = read_counts(bits, kind)
                unseen = discount * kinds / (max(total, 1) * (kinds + 1)) if kinds else 1.0
                single = np.where(n > 0, np.maximum(n - discount, 0) / max(total, 1), 0) + unseen
                chance = single[which]
                pair, at = _pairs(tokens, starts)
                if len(at):
                    pair_kind, pair_which = np.unique(pair, return_inverse=True)
                    seen = read_counts(bits, pair_kind)[pair_which]
                    chance[at] = (seen + PAIR_WEIGHT * chance[at]) / (np.maximum(n[which[at - 1]], seen) + PAIR_WEIGHT)
                # The base: exact counts, held here or left for the join.
                exact = np.zeros(len(kind), dtype=np.int64)
                if len(held_grams):
                    near = np.minimum(np.searchsorted(held_grams, kind), len(held_grams) - 1)
                    exact = np.where(held_grams[near] == kind, held_counts[near], 0)
                exact = exact[which]
                sums = lambda x: np.add.reduceat(x, starts[:-1])
                rest = exact == 0
                cut = np.concatenate([[0], np.cumsum(sums(rest.astype(np.int64)))])
                size = end - first
                yield pa.RecordBatch.from_arrays([
                    pa.array(task + row + np.arange(size)), batch["doc_id"].slice(first, size), batch["held_out"].slice(first, size),
                    pa.array(np.diff(starts).astype(np.int64)), pa.array(sums((~rest).astype(np.int64))),
                    pa.array(sums(np.log10(exact + 1.0))), pa.array(sums(np.log10(chance))),
                    pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(tokens[rest].view(np.int64)))],
                    ["row", "doc_id", "held_out", "n_tokens", "n_held", "held_sum", "score", "rest"])
                row += size

    rows = stored(_texts(docs).mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, n_held long, "
                                          "held_sum double, score double, rest array<long>"), "scored-texts")
    rest = rows.select("row", F.explode("rest").alias("gram")).join(words.where(F.col("n") < held), "gram").groupBy("row").agg(
        F.count("*").alias("n_rest"), F.sum(F.log10(F.col("n") + 1.0)).alias("rest_sum"))
    return rows.drop("rest").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_held") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("held_sum") + F.coalesce("rest_sum", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + kinds + 1)))
        .alias("base_score"), "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_table(spark, root, "documents"))
