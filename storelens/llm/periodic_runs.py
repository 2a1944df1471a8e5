"""Periodic passages: stretches in which the same words come again and again.

Suffixes of a text that begin alike are united in classes, the longest common
beginnings first. A class keeps the places of its suffixes in order. Two places
that become neighbours there, no further apart than what their suffixes have in
common, begin a stretch that repeats with their distance as its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.word_hashes import slices
from storelens.sources.tables import read_table

#: A run has at least so many words, and its period comes at least so many times.
MIN_LENGTH = 6
MIN_PERIODS = 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """Order of all suffixes by their first 1, 2, 4, ... words, until no two are alike.

    Suffixes with the same beginning share a rank. Each array has one more
    entry, for the end.
    """
    n = len(words)
    rank = np.full(n + 1, -1, dtype=np.int64)
    shared = np.argsort(words, kind="stable")
    key, old, step, levels = words[shared], np.zeros(n, dtype=np.int64), 0, []
    while True:
        place = np.arange(len(shared))
        fresh = np.ones(len(shared) + 1, dtype=bool)
        fresh[1:-1] = key[1:] != key[:-1]
        group = np.ones(len(shared), dtype=bool)
        group[1:] = old[1:] != old[:-1]
        since = np.maximum.accumulate(np.where(fresh[:-1], place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        rank = rank.copy()
        rank[shared] = old + since
        levels.append(rank)
        shared = shared[~(fresh[:-1] & fresh[1:])]
        if not len(shared):
            return levels
        step = 2 * step or 1
        key = rank[shared] * (n + 2) + rank[np.minimum(shared + step, n)] + 1
        order = np.argsort(key, kind="stable")
        shared, key = shared[order], key[order]
        old = rank[shared]


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common at their beginning."""
    a, b, length = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
    for k in reversed(range(len(levels))):
        step = (levels[k][a] == levels[k][b]) << k
        a, b, length = a + step, b + step, length + step
    return length


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run among numbered words, by start and period.

    ``min_periods`` is 2 or more.
    """
    if len(words) < min_length:
        return []
    # What two places of a run have in common at least, whatever its period.
    least = min(max(min_length - q, (min_periods - 1) * q, 1) for q in range(1, min_length + 1))
    levels = _ranks(words)
    begins = levels[min(least.bit_length(), len(levels)) - 1][:-1]
    places = np.flatnonzero(np.bincount(begins, minlength=len(words))[begins] > 1)
    places = places[np.argsort(levels[-1][places])]
    common = _common(levels, places[:-1], places[1:])
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]

    above, members, runs = list(range(len(places))), [[p] for p in places.tolist()], []

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for edge, length in zip(edges.tolist(), common[edges].tolist()):
        large, small = top(edge), top(edge + 1)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        above[small] = large
        old, new = members[large], members[small]
        members[small] = None
        for k, x in enumerate(new):
            at = bisect_left(old, x)
            pairs = []
            if at and (k == 0 or new[k - 1] < old[at - 1]):
                pairs.append((old[at - 1], x))
            if at < len(old) and (k + 1 == len(new) or old[at] < new[k + 1]):
                pairs.append((x, old[at]))
            for a, b in pairs:
                period = b - a
                if (min_periods - 1) * period <= length and period + length >= min_length and (
                        a == 0 or words[a - 1] != words[b - 1]):
                    runs.append((a, period + length, period))
        if len(new) == 1:
            old.insert(at, x)
        else:
            old += new
            old.sort()
    return sorted(runs, key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Runs of every row of ``docs(doc_id, text, ...)``, and its text with each run cut to one period.

    Columns: doc_id, n_words, runs (start, length and period in words, by start
    and period) and collapsed (binary; the words left, joined by one space).
    Words are separated by ASCII white space, and case counts. A null or empty
    text has no words and no runs. Repeated rows are each reported; other
    columns are ignored. Every row is read by one task and nothing is shuffled.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in slices(batch["text"]):
                data, texts, ids, number = data.tobytes(), [], [], count()
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    texts.append(data[a:b].split())
                    known = defaultdict(number.__next__)  # no two texts share a number
                    ids += map(known.__getitem__, texts[-1])
                starts = np.cumsum([0, *map(len, texts)])
                found = [[] for _ in texts]
                runs = find_runs(np.array(ids, dtype=np.int64), min_length, min_periods)
                owners = np.searchsorted(starts, [r[0] for r in runs], side="right") - 1
                for k, (start, length, period) in zip(owners.tolist(), runs):
                    found[k].append({"start": start - int(starts[k]), "length": length, "period": period})
                for k, own in enumerate(found):
                    if own:
                        gone = np.zeros(len(texts[k]) + 1, dtype=np.int64)
                        for r in own:
                            gone[r["start"] + r["period"]] += 1
                            gone[r["start"] + r["length"]] -= 1
                        texts[k] = [w for w, out in zip(texts[k], np.cumsum(gone).tolist()) if not out]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, end - first), pa.array(np.diff(starts)), pa.array(found, pa.list_(RUN)),
                    pa.array([b" ".join(t) for t in texts], pa.binary())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        read, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its number of runs, the one that repeats most often, and digests.

    The strongest run has the greatest length for its period; of equal ones the
    first counts. Its columns are null where there is no run. ``runs_sha256``
    covers a line ``start,length,period`` for each run.
    """
    strongest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return periodic_runs(docs).withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, root: str) -> DataFrame:
    """Periodic passages of all documents."""
    return run_report(read_table(spark, root, "documents"))
