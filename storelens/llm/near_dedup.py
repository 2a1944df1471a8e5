"""Near-duplicates by bottom-k sketches from one hash function.

The k smallest hashes of a text's shingles are its sketch. Inverted lists of
these values, rarest first, bring together texts whose sketches overlap; the
sketch of their union estimates how alike they are. What passes falls into
clusters, and within a cluster whole shingle sets decide, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.chosen_rows import keep_rows
from storelens.llm.word_hashes import chain, hash_words, slices
from storelens.operators.components import component_labels
from storelens.session import stored
from storelens.sources.tables import read_table

#: Values in a sketch. Of two texts that are 80 % alike, fewer than SHARED of
#: the smallest K values of the union are in both with a chance of 1 in 10**7.
K = 48
SHARED = 22
#: Lists of more texts aren't paired; all their texts go into one cluster.
LONG_LIST = 32
#: Clusters with more shingles are compared in pairs of blocks of about this many.
BLOCK = 1_000_000


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``n`` words, hashed and sorted; fewer words make one."""
    for _, _, data, bounds in slices(texts):
        hashes, starts = hash_words(data, bounds)
        for a, b in zip(starts[:-1], starts[1:]):
            yield np.unique(chain(hashes[a:b], min(n, b - a)) if b > a else hashes[:0])


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
                       F.col("text").cast("binary").alias("text"))


def sketches(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, same, sketch``; ``same`` is one string for equal sets only."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, values = [], [], []
            for s in shingle_sets(batch["text"], n):
                sizes.append(len(s))
                same.append(f"{len(s)}-{int(s.sum(dtype=np.uint64)):x}-{int(np.bitwise_xor.reduce(s * s)) if len(s) else 0:x}")
                values.append(s[:K].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(same, pa.string()),
                 pa.array(values, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n_shingles", "same", "sketch"])

    return _keyed(docs).mapInArrow(sketch, "doc_id long, text_hash long, n_shingles long, same string, sketch array<long>")


def _alike(a: str, b: str) -> Column:
    """Whether the sketch of the union of two texts has enough values that both hold."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, K)
    both = F.array_intersect(a, b)
    # The first test is cheap and turns most unlike texts away.
    return (F.size(both) * K >= F.greatest(F.size(a), F.size(b)) * SHARED) & (
        F.size(F.array_intersect(union, both)) * K >= F.size(union) * SHARED)


def _near_size(a: str, b: str, threshold: float) -> Column:
    return F.least(a, b) >= threshold * F.greatest(a, b)


def candidate_clusters(sets: DataFrame, threshold: float) -> DataFrame:
    """``node, component`` for texts of ``sets(id, size, sketch)``; those that may be alike share a component.

    Sketches of texts that are alike share SHARED of K values or more, so
    they still share one when each drops its SHARED - 1 most frequent values:
    most passages found everywhere make no lists. The texts of a list are
    paired, and the sketch of their union decides. A long list would make too
    many pairs; its texts are clustered as they are, for whole sets to decide.
    """
    values = sets.select("id", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    found = values.join(common, "value").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("n", "value"))).alias("found"))
    dropped = F.greatest(F.floor(F.size("sketch") * SHARED / K) - 1, F.lit(0))
    entries = sets.join(found, "id").withColumn("used", (F.size("found") - dropped).cast("int")).where("used > 0")
    entries = stored(entries.select("id", "size", "sketch", F.slice("found", 1, F.col("used"))["value"].alias("values")),
                     "sketch-lists")
    lists = entries.select("id", F.explode("values").alias("value")).groupBy("value").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = entries.select("id", "size", "sketch", F.explode("values").alias("value")).join(lists, "value")
    short = members.where(F.col("n") <= LONG_LIST)
    pairs = short.alias("x").join(short.alias("y"), (F.col("x.value") == F.col("y.value")) & (F.col("x.id") < F.col("y.id"))
                                  & _near_size("x.size", "y.size", threshold) & _alike("x.sketch", "y.sketch"))
    return component_labels(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).unionByName(
        members.where(F.col("n") > LONG_LIST).select(F.col("id").alias("a"), F.col("first").alias("b"))))


def _exact_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets with 100 * intersection >= percent * union.

    Sets already connected are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    group = np.arange(len(sets))
    links = []
    first, last = np.searchsorted(values, values, "left"), np.searchsorted(values, values, "right")
    weight = np.bincount(owner, weights=last - first, minlength=len(sets)) / sizes
    order = np.argsort(-weight, kind="stable")
    for i in order:
        # Texts connected with the first need no further link among themselves.
        if i != order[0] and group[i] == group[order[0]]:
            continue
        a, b = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
        held = np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a) + np.arange((b - a).sum())
        both = np.bincount(owner[held], minlength=len(sets))
        near = np.flatnonzero((100 * both >= percent * (sizes + sizes[i] - both)) & (group != group[i]))
        for j in near:
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs(doc_id, text, ...)``: its shingle count and its group.

    Shingles are runs of ``n`` words, A-Z lower-cased; texts are linked when
    100 * intersection >= percent * union of their shingles. Columns: doc_id,
    n_shingles, component_id (the smallest doc_id reachable), kept (whether
    that is the row's own), text_hash and first (whether doc_id and text_hash
    are the smallest of the group). Texts without words are linked with
    nothing. Rows with a null doc_id are in no group but their own and stay.
    """
    rows = stored(sketches(docs, n), "sketches")
    sets = rows.where("n_shingles > 0 and doc_id is not null").groupBy("same").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("lead"), F.first("n_shingles").alias("size"),
        F.first("sketch").alias("sketch")).withColumn("id", F.xxhash64("same"))
    sets = stored(sets, "shingle-sets")
    clusters = stored(candidate_clusters(sets.select("id", "size", "sketch"), percent / 100), "clusters")
    members = clusters.join(sets.select(F.col("id").alias("node"), "size", "lead"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK).alias("blocks"))
    members = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # A text meets those of every block of its cluster, its own included.
    members = members.select("node", "lead.*", "component", "own", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        "node", "doc_id", "text_hash", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("node")
        found = list(shingle_sets(pa.array(pdf["text"], pa.binary()), n))
        return pd.DataFrame(_exact_links(pdf["node"].to_numpy(), found, percent), columns=["a", "b"])

    links = _keyed(docs).join(members, ["doc_id", "text_hash"]).groupBy("component", "low", "high").applyInPandas(
        compare, "a long, b long")
    groups = component_labels(links).withColumnRenamed("node", "id")
    sets = stored(sets.join(groups, "id", "left").select("same", "lead", F.coalesce("component", "id").alias("group")), "groups")
    leads = sets.groupBy("group").agg(F.min("lead").alias("lead"))
    found = rows.drop("sketch").join(sets.drop("lead").join(leads, "group"), "same", "left")
    alone = F.col("doc_id").isNull() | F.col("lead").isNull()
    return found.withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("lead.doc_id"))).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash",
        (alone | (F.struct("doc_id", "text_hash") == F.col("lead"))).alias("first"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; all without words stay."""
    first = near_duplicates(docs, n, percent).where("first").select("doc_id", "text_hash")
    return keep_rows(docs, first, F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all documents by runs of four words."""
    return near_duplicates(read_table(spark, root, "documents"), n=4).drop("first")
