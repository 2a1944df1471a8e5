"""How differently the sources of a language use its words.

The counts of each source are the leaves of a segment tree over the terms. Trees
are built from the leaves up and equal subtrees become one node, whichever
sources and places they come from. Two trees are then compared from the top
down, level by level, and a pair of nodes that comes up many times is followed
and priced once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.session import stored
from storelens.sources.tables import read_table

#: Documents of a language that a term must occur in to be kept.
MIN_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Added to each count, so that no share is 0.
ADDED = 2
#: Shares are whole numbers out of so many.
SCALE_STEPS = (1000, 1000, 1000)
#: Counts (sources times terms) whose trees one task builds at once.
CELLS = 1 << 16
#: Different terms that a task adds up before it passes their counts on.
COUNTED_AT_ONCE = 500_000

#: Letters and all characters beyond ASCII make terms; A-Z are lower-cased, other bytes become spaces.
_letters = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()

RESULT = "lang string, source string, part string, item binary, value long"


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term, and documents with it."""

    def batch_of(counts: dict, found: dict) -> pa.RecordBatch:
        rows = [(*group, term, n, found[group][term]) for group, own in counts.items() for term, n in own.items()]
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, found = {}, {}
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                words = text.as_py().translate(_letters).split()
                counts.setdefault((lang, source), Counter()).update(words)
                found.setdefault((lang, source), Counter()).update(set(words))
            if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
                yield batch_of(counts, found)
                counts, found = {}, {}
        yield batch_of(counts, found)

    rows = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "lang string, source string, term binary, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * counts / whole), exactly for any whole below 9 * 10**15."""
    share, rest = np.zeros_like(counts), counts
    for step in SCALE_STEPS:
        share, rest = share * step + rest * step // whole, rest * step % whole
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Forest:
    """Segment trees of several sources over the same terms, with one node for equal subtrees."""

    def __init__(self, counts: np.ndarray):
        """``counts`` has a row for each source and a column for each term."""
        sources, terms = counts.shape
        leaves = np.full((sources, 1 << max(terms - 1, 0).bit_length()), -1, dtype=np.int64)  # -1: beyond the last term
        leaves[:, :terms] = counts
        self.counts, nodes = np.unique(leaves, return_inverse=True)
        nodes, self.children = nodes.reshape(leaves.shape), []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            kinds, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.children.append((kinds // size, kinds % size))
            nodes = above.reshape(sources, -1)
        self.roots = nodes[:, 0]

    def distances(self, one: int, others: np.ndarray, wholes: np.ndarray) -> np.ndarray:
        """Sums of the distances of all terms between a source and each of ``others``.

        ``wholes`` holds for each source what its counts are shares of.
        """
        pair, left, right = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        steps = []
        for first, second in reversed(self.children):
            pair, left, right = (np.concatenate([pair, pair]), np.concatenate([first[left], second[left]]),
                                 np.concatenate([first[right], second[right]]))
            size = int(max(left.max(), right.max())) + 1
            kinds, place = np.unique((pair * size + left) * size + right, return_inverse=True)
            steps.append(place)
            pair, left, right = kinds // size // size, kinds // size % size, kinds % size
        left, right = self.counts[left], self.counts[right]
        price = np.where(left < 0, 0, distance(shares(np.maximum(left, 0) + ADDED, wholes[one]),
                                               shares(np.maximum(right, 0) + ADDED, wholes[others][pair])))
        for place in reversed(steps):
            price = price[place].reshape(2, -1).sum(axis=0)
        return price


def _compare(cells: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances between all sources over the terms of one block, and each source's leading terms there."""
    lang, names = groups["lang"][0].as_py(), groups["source"].to_pylist()
    kept = groups["kept"][0].as_py()
    at = {name: i for i, name in enumerate(names)}
    terms = sorted(set(cells["term"].to_pylist()))
    column = {term: i for i, term in enumerate(terms)}
    counts = np.zeros((len(names), len(terms)), dtype=np.int64)
    counts[[at[s] for s in cells["source"].to_pylist()], [column[t] for t in cells["term"].to_pylist()]] = cells["n"].to_numpy()
    totals = groups["total"].to_numpy()
    wholes = totals + ADDED * kept
    rows = []
    forest = Forest(counts) if terms else None
    for i, name in enumerate(names):
        others = np.arange(i + 1, len(names))
        values = forest.distances(i, others, wholes) if terms and len(others) else np.zeros(len(others), np.int64)
        for j, value in zip(others.tolist(), values.tolist()):
            rows += [(name, "pair", names[j].encode(), value), (names[j], "pair", name.encode(), value)]
    if terms:
        usual = shares(counts.sum(axis=0) + ADDED, totals.sum() + ADDED * kept)
        for i, name in enumerate(names):
            own = shares(counts[i] + ADDED, wholes[i])
            more = np.flatnonzero((counts[i] > 0) & (own > usual))
            value = distance(own[more], usual[more])
            best = np.argsort(-value, kind="stable")[:TOP_TERMS]
            rows += [(name, "term", terms[t], v) for t, v in zip(more[best].tolist(), value[best].tolist())]
    source, part, item, value = zip(*rows) if rows else ([], [], [], [])
    return pa.table({"lang": pa.array([lang] * len(rows), pa.string()), "source": pa.array(source, pa.string()),
                     "part": pa.array(part, pa.string()), "item": pa.array(item, pa.binary()), "value": pa.array(value, pa.int64())})


def source_divergence(docs: DataFrame) -> DataFrame:
    """Sources of each language ranked by their distance, and the terms each uses more than its language does.

    ``docs`` has ``lang``, ``source`` and ``text``; null counts as empty in all
    three, and repeated rows count each time. Terms found in fewer than
    ``MIN_DOCUMENTS`` documents of the language are left out. A source without
    any term still takes part; without kept terms all distances are 0.
    Columns: lang, source, part (``pair`` or ``term``), item (the other source,
    or the term), value, rank (from 1, largest value first, then by item). All
    arithmetic is on whole numbers.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    cells = count_terms(docs).withColumn("docs", F.sum("docs").over(Window.partitionBy("lang", "term")))
    cells = stored(cells.where(F.col("docs") >= MIN_DOCUMENTS).select("lang", "source", "term", "n"), "term-counts")
    kept = cells.groupBy("lang").agg(F.count_distinct("term").alias("kept"))
    groups = docs.select("lang", "source").distinct().join(
        cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(kept, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "kept"]), "source-totals")
    # A task gets all sources' counts of one block of terms.
    blocks = groups.groupBy("lang").agg(
        F.greatest(F.ceil(F.count("*") * F.max("kept") / CELLS), F.lit(1)).cast("long").alias("blocks"))
    cells = cells.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).drop("blocks")
    groups = groups.join(blocks, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    parts = cells.groupBy("lang", "block").cogroup(groups.groupBy("lang", "block")).applyInArrow(_compare, RESULT)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn(
        "rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)).select(
        "lang", "source", "part", F.col("item").cast("string"), "value", "rank")


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of all documents."""
    return source_divergence(read_table(spark, root, "documents"))
