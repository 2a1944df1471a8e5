"""How well recommended items match what members liked in reviews kept back from the model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.models import RatingModel, is_test
from storelens.session import fresh_dir, stored
from storelens.sources.tables import read_table

TOP = 10
SCORES = ["precision_at_10", "average_precision", "ndcg_at_10"]


def recommend_unseen(train: DataFrame, rank: int = 8) -> DataFrame:
    """``member_sk, recommended``: the best-rated items of each member among those not in its own reviews.

    A member with n items of its own needs the best n + 10 to be left with 10,
    so members are asked for in groups of similar n.
    """
    model = RatingModel(train, rank)
    own = stored(train.select("member_sk", "item_sk").distinct(), "own-items")
    sizes = stored(own.groupBy("member_sk").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("power")), "own-item-counts")
    powers = [r["power"] for r in sizes.select("power").distinct().collect()]  # a power of two each
    top = reduce(DataFrame.unionByName, [model.top_items(TOP + 2 ** p, sizes.where(F.col("power") == p)) for p in powers])
    ranked = F.array_sort(F.collect_list(F.struct("rank", "item_sk")))
    return top.join(own, ["member_sk", "item_sk"], "left_anti").groupBy("member_sk").agg(
        F.slice(ranked, 1, TOP)["item_sk"].alias("recommended"))


def score_rankings(lists: DataFrame) -> DataFrame:
    """Add precision, average precision and discounted gain to rows of ``recommended`` and ``relevant`` items."""
    hits = F.filter(F.transform("recommended", lambda x, i: F.when(F.array_contains("relevant", x), i + 1)), lambda r: r.isNotNull())

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    gains = total(F.transform("hits", lambda r: 1 / F.log2(r + 1)))
    most = total(F.transform(F.sequence(F.lit(1), F.least(F.lit(TOP), F.size("relevant"))), lambda r: 1 / F.log2(r + 1)))
    return lists.withColumn("hits", hits).withColumns({
        "precision_at_10": F.size("hits") / TOP,
        "average_precision": total(F.transform("hits", lambda r, i: (i + 1) / r)) / F.size("relevant"),
        "ndcg_at_10": gains / most}).drop("hits")


def ranking_scores(reviews: DataFrame) -> DataFrame:
    """Recommendations learned from four fifths of the reviews, scored on the items liked in the others."""
    rated = reviews.where("item_sk is not null and rating is not null and member_sk is not null")
    train, held = rated.where(~is_test(F.col("review_id"))), rated.where(is_test(F.col("review_id")))
    liked = held.where("rating >= 4").select("member_sk", "item_sk").distinct().join(train, ["member_sk", "item_sk"], "left_anti")
    relevant = liked.groupBy("member_sk").agg(F.sort_array(F.collect_list("item_sk")).alias("relevant"))
    members = train.select("member_sk").distinct().join(relevant, "member_sk")
    none = F.array().cast("array<bigint>")
    lists = members.join(recommend_unseen(train), "member_sk", "left").withColumn("recommended", F.coalesce("recommended", none))
    return score_rankings(lists.select("member_sk", "recommended", "relevant"))


def mean_scores(scores: DataFrame) -> DataFrame:
    """One row: members scored and the mean of each score."""
    return scores.agg(F.count("*").alias("members"), *[F.avg(s).alias(s) for s in SCORES])


def recommendation_ranking_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of each member; their means are written beside them, in ``means``."""
    base = fresh_dir(spark, "recommendation_ranking_scores")
    ranking_scores(read_table(spark, root, "reviews")).write.parquet(f"{base}/members")
    scores = spark.read.parquet(f"{base}/members")
    mean_scores(scores).write.parquet(f"{base}/means")
    return scores
