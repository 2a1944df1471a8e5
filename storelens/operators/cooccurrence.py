"""Items that occur together: in the purchases of one customer, or in the baskets of one state.

With a row per group (customer or basket) and a column per item, the counts
are the product of the matrix with itself. It is made in blocks: groups are
dealt to blocks of about PAIRS pairs, and a group of more than PART items is
split into parts that meet two at a time. A block's pairs are counted within
its task, so only one count per pair and block is shuffled. There are as many
tasks as blocks, so that a task's memory doesn't grow with the input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.session import stored
from storelens.sources.tables import read_table

#: Pairs that a block counts at once, about.
PAIRS = 4_000_000
#: Items of one group that stay together.
PART = 2_000


def _count_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of items that share a group of one block, smaller item first, with their number of groups."""
    scope, _, low, high = key
    rows = rows.sort_values(["group", "part", "item"], ignore_index=True)
    items, item = np.unique(rows["item"].to_numpy(), return_inverse=True)
    group, part = pd.factorize(rows["group"])[0], rows["part"].to_numpy()
    ends = np.searchsorted(group, group, "right")
    if low == high:  # each item meets those after it
        left, starts = np.arange(len(rows)), np.arange(len(rows)) + 1
    else:  # each item of the lower part meets all of the higher part
        left = np.flatnonzero(part == low)
        starts = np.searchsorted(group * 2 + (part == high), group[left] * 2 + 1, "left")
    sizes = ends[left] - starts
    first = np.repeat(item[left], sizes)
    second = item[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    pairs, n = np.unique(np.minimum(first, second) * len(items) + np.maximum(first, second), return_counts=True)
    return pd.DataFrame({"scope": scope, "item_a": items[pairs // len(items)], "item_b": items[pairs % len(items)], "n": n})


def shared_groups(entries: DataFrame) -> DataFrame:
    """``scope, item_a, item_b, n``: in how many groups of a scope two items occur together.

    ``entries(scope string, group long, item long)`` has no nulls and no
    repeated rows. Pairs come with the smaller item first; those without a
    common group are left out.
    """
    sizes = entries.groupBy("scope", "group").agg(F.count("*").alias("size")).where("size > 1")
    pairs = sizes.agg(F.sum(F.col("size") * (F.col("size") - 1) / 2)).first()[0] or 0
    blocks = int(pairs // PAIRS) + 1
    parts = F.ceil(F.col("size") / PART)
    dealt = entries.join(sizes.withColumn("parts", parts).drop("size"), ["scope", "group"]).withColumn(
        "part", F.pmod(F.xxhash64("item"), F.col("parts"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "scope", F.pmod(F.xxhash64("group"), F.lit(blocks)).alias("block"), F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"), "group", "part", "item")
    tasks = max(blocks, int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counted = dealt.repartition(tasks, "scope", "block", "low", "high").groupBy("scope", "block", "low", "high").applyInPandas(
        _count_pairs, "scope string, item_a long, item_b long, n long")
    return counted.repartition(tasks, "scope", "item_a", "item_b").groupBy("scope", "item_a", "item_b").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- customers also bought

ALSO_BOUGHT_ITEMS_SQL = """
WITH e AS (SELECT DISTINCT sscustomersk AS c, ssitemsk AS i FROM store_sales
           WHERE sscustomersk IS NOT NULL AND ssitemsk IS NOT NULL),
n AS (SELECT i, count(*) AS buyers FROM e GROUP BY i),
p AS (SELECT x.i AS a, y.i AS b, count(*) AS shared FROM e x JOIN e y ON x.c = y.c AND x.i <> y.i GROUP BY ALL),
s AS (SELECT a, b, shared, CAST(shared * shared AS DOUBLE) / (na.buyers * nb.buyers) AS score
      FROM p JOIN n na ON na.i = a JOIN n nb ON nb.i = b)
SELECT a AS item_sk, CAST(row_number() OVER (PARTITION BY a ORDER BY score DESC, b) AS INT) AS rank,
       b AS also_item_sk, shared, score
FROM s QUALIFY rank <= 10
"""


def also_bought(sales: DataFrame, n: int = 10) -> DataFrame:
    """For each item the ``n`` others whose buyers overlap most with its own.

    The score is the squared cosine of both sets of buyers; equal scores go by
    the smaller item. Every customer counts in full.
    """
    bought = stored(sales.where("sscustomersk is not null and ssitemsk is not null").select(
        F.lit("").alias("scope"), F.col("sscustomersk").alias("group"), F.col("ssitemsk").alias("item")).distinct(), "buyers")
    buyers = bought.groupBy("item").agg(F.count("*").alias("buyers"))
    pairs = stored(shared_groups(bought).join(buyers.select(F.col("item").alias("item_a"), F.col("buyers").alias("a")), "item_a").join(
        buyers.select(F.col("item").alias("item_b"), F.col("buyers").alias("b")), "item_b").select(
        "item_a", "item_b", F.col("n").alias("shared"), (F.col("n") * F.col("n") / (F.col("a") * F.col("b"))).alias("score")), "pairs")
    both = pairs.select(F.col("item_a").alias("item_sk"), F.col("item_b").alias("also_item_sk"), "shared", "score").unionByName(
        pairs.select(F.col("item_b").alias("item_sk"), F.col("item_a").alias("also_item_sk"), "shared", "score"))
    best = Window.partitionBy("item_sk").orderBy(F.desc("score"), "also_item_sk")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "item_sk", "rank", "also_item_sk", "shared", "score")


def also_bought_items(spark: SparkSession, root: str) -> DataFrame:
    return also_bought(read_table(spark, root, "store_sales"))


# ---------------------------------------------------------------- baskets of a state

STORE_BASKET_LIFT_BY_STATE_SQL = """
WITH l AS (SELECT DISTINCT sstate, ssticketnumber AS t, ssitemsk AS i FROM store_sales JOIN store ON ssstoresk = sstoresk
           WHERE sstate IS NOT NULL AND ssitemsk IS NOT NULL AND ssticketnumber IS NOT NULL),
b AS (SELECT sstate, count(DISTINCT t) AS baskets FROM l GROUP BY 1),
n AS (SELECT sstate, i, count(*) AS n FROM l GROUP BY ALL),
p AS (SELECT x.sstate, x.i AS item_a, y.i AS item_b, count(*) AS pair_baskets
      FROM l x JOIN l y ON x.sstate = y.sstate AND x.t = y.t AND x.i < y.i GROUP BY ALL)
SELECT p.sstate, item_a, item_b, baskets, pair_baskets, pair_baskets / baskets AS support,
       CAST(pair_baskets * baskets AS DOUBLE) / (na.n * nb.n) AS lift
FROM p JOIN b ON b.sstate = p.sstate JOIN n na ON na.sstate = p.sstate AND na.i = item_a
JOIN n nb ON nb.sstate = p.sstate AND nb.i = item_b
"""


def basket_lift(sales: DataFrame, store: DataFrame) -> DataFrame:
    """Pairs of items that share a basket of a state, and how much more often than by chance.

    Lines without a ticket, an item or a store of a known state are left out.
    """
    entries = stored(sales.where("ssticketnumber is not null and ssitemsk is not null").join(
        store.where("sstate is not null").select("sstoresk", "sstate"), F.col("ssstoresk") == F.col("sstoresk")).select(
        F.col("sstate").alias("scope"), F.col("ssticketnumber").alias("group"), F.col("ssitemsk").alias("item")).distinct(), "baskets")
    baskets = entries.select("scope", "group").distinct().groupBy("scope").agg(F.count("*").alias("baskets"))
    held = entries.groupBy("scope", "item").agg(F.count("*").alias("held"))
    return shared_groups(entries).join(baskets, "scope").join(
        held.select("scope", F.col("item").alias("item_a"), F.col("held").alias("a")), ["scope", "item_a"]).join(
        held.select("scope", F.col("item").alias("item_b"), F.col("held").alias("b")), ["scope", "item_b"]).select(
        F.col("scope").alias("sstate"), "item_a", "item_b", "baskets", F.col("n").alias("pair_baskets"),
        (F.col("n") / F.col("baskets")).alias("support"),
        (F.col("n") * F.col("baskets") / (F.col("a") * F.col("b"))).alias("lift"))


def store_basket_lift_by_state(spark: SparkSession, root: str) -> DataFrame:
    return basket_lift(read_table(spark, root, "store_sales"), read_table(spark, root, "store"))
