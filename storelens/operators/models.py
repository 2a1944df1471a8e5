"""Learned models over the retail data, with Spark ML estimators.

Fitting is distributed by the estimators themselves (normal equations and
gradients as tree aggregates, ALS blocks, FP-trees per partition); only the
fitted model, a small object, lives on the driver. Each job returns rows a
data team can store: coefficients, assignments, recommendations, rules,
held-out predictions and their scores.
"""

from __future__ import annotations

import math
import re

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import Bucketizer, CountVectorizer, IDF, VectorAssembler, Word2Vec
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import (
    DecisionTreeRegressor, GBTRegressor, IsotonicRegression, LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.aggregates import baskets
from storelens.operators.statistics import min_max_scaled, store_features
from storelens.operators.text import review_token_lists, word_counts
from storelens.session import stored
from storelens.sources.tables import read_table

SEED = 17


# ---------------------------------------------------------------- linear regression

def profit_linear_fit(sales: DataFrame) -> DataFrame:
    """Least-squares fit of net profit on extended price, wholesale cost and coupon."""
    spark = sales.sparkSession
    feats = ["ssextsalesprice", "ssextwholesalecost", "sscouponamt"]
    rows = sales.select("ssnetprofit", *feats).na.drop()
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="ssnetprofit", regParam=0.0,
                             elasticNetParam=0.0, solver="normal", fitIntercept=True,
                             standardization=False).fit(data)
    r2 = float(model.summary.r2)
    out = [("intercept", float(model.intercept), r2)] + [
        (name, float(c), r2) for name, c in zip(feats, model.coefficients.toArray())]
    return spark.createDataFrame(out, "term string, coefficient double, r2 double")


def netprofit_regression(spark: SparkSession, root: str) -> DataFrame:
    return profit_linear_fit(read_table(spark, root, "store_sales"))


# ---------------------------------------------------------------- store clusters

def _nearest(features: list[str], centres: list[list[float]]) -> Column:
    """Number of the nearest centre; of equally near ones the first."""
    distances = [sum((F.col(f) - F.lit(x)) ** 2 for f, x in zip(features, c)) for c in centres]
    return F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(j).alias("j")) for j, d in enumerate(distances)]))["j"]


def nearest_centroid_clusters(points: DataFrame, features: list[str], k: int = 4) -> DataFrame:
    """K-means clusters in which every point sits with its nearest cluster mean.

    ``KMeans`` gives the starting centres; rounds over the points then move
    each centre to the mean of its members until no point changes its cluster.
    Empty clusters are dropped and the remaining ones numbered 0..k-1. Centres
    are k small vectors held on the driver.
    """
    distinct = points.select(*features).distinct().count()
    if not distinct:
        return points.withColumn("cluster", F.lit(None).cast("int"))
    k = min(k, distinct)
    vec = VectorAssembler(inputCols=features, outputCol="_f").transform(points)
    model = KMeans(k=k, seed=SEED, featuresCol="_f", maxIter=100, tol=0.0).fit(vec)
    centres, before = [list(map(float, c)) for c in model.clusterCenters()], None
    while True:
        moved = F.lit(True) if before is None else _nearest(features, before) != _nearest(features, centres)
        means = points.groupBy(_nearest(features, centres).alias("cluster")).agg(
            F.count_if(moved).alias("moved"), *[F.avg(f).alias(f) for f in features]).collect()
        if not any(r["moved"] for r in means):
            break
        before, centres = centres, list(centres)
        for r in means:
            centres[r["cluster"]] = [float(r[f]) for f in features]
    filled = F.array(*[F.lit(c) for c in sorted(r["cluster"] for r in means)])
    return points.withColumn("cluster", (F.array_position(filled, _nearest(features, centres)) - 1).cast("int"))


def store_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    cols = ["revenue_scaled", "lines_scaled", "avg_quantity_scaled"]
    feats = store_features(read_table(spark, root, "store_sales")).persist()
    scaled = min_max_scaled(feats, ["revenue", "lines", "avg_quantity"]).na.drop(subset=cols)
    return nearest_centroid_clusters(scaled, cols, k).select("ssstoresk", *cols, "cluster")


# ---------------------------------------------------------------- recommendations

def _numbered(ids: DataFrame, name: str) -> DataFrame:
    """``id`` with an integer ``name`` for each distinct id, numbered in 1024 groups at once."""
    group = F.pmod(F.xxhash64("id"), F.lit(1024))
    nth = F.row_number().over(Window.partitionBy("group").orderBy("id")) - 1
    return ids.distinct().withColumn("group", group).select("id", (nth * 1024 + F.col("group")).cast("int").alias(name))


class RatingModel:
    """A factorisation of members' ratings of items, with their own 64-bit ids.

    The factorisation takes 32-bit ids, so members and items are numbered
    first and get their own ids back at the end.
    """

    def __init__(self, reviews: DataFrame, rank: int):
        rated = reviews.filter("rating is not null and item_sk is not null and member_sk is not null")
        self.users = stored(_numbered(rated.select(F.col("member_sk").alias("id")), "user"), "rated-members")
        self.items = stored(_numbered(rated.select(F.col("item_sk").alias("id")), "item"), "rated-items")
        ratings = rated.join(self.users, rated["member_sk"] == self.users["id"]).drop("id").join(
            self.items, rated["item_sk"] == self.items["id"]).select("user", "item", F.col("rating").cast("float").alias("rating"))
        self.model = ALS(rank=rank, maxIter=10, regParam=0.1, userCol="user", itemCol="item", ratingCol="rating",
                         coldStartStrategy="drop", seed=SEED, nonnegative=True).fit(ratings)

    def top_items(self, n: int, members: DataFrame | None = None) -> DataFrame:
        """``member_sk, rank, item_sk, score``: the n items with the highest predicted rating, for all or some members."""
        if members is None:
            recs = self.model.recommendForAllUsers(n)
        else:
            recs = self.model.recommendForUserSubset(self.users.join(members, F.col("id") == F.col("member_sk"), "left_semi"), n)
        recs = recs.join(self.users.withColumnRenamed("id", "member_sk"), "user").select(
            "member_sk", F.posexplode("recommendations").alias("pos", "r"))
        return recs.withColumn("item", F.col("r.item")).join(self.items.withColumnRenamed("id", "item_sk"), "item").select(
            "member_sk", (F.col("pos") + 1).alias("rank"), "item_sk", F.col("r.rating").alias("score"))


def recommend_items(reviews: DataFrame, top_n: int = 5, rank: int = 8) -> DataFrame:
    """Top-n items for each member from a factorisation of their review ratings."""
    return RatingModel(reviews, rank).top_items(top_n)


def item_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend_items(read_table(spark, root, "reviews"))


# ---------------------------------------------------------------- frequent patterns

def association_rules(basket_items: DataFrame, min_support: float = 0.01,
                      min_confidence: float = 0.1) -> DataFrame:
    """Frequent item sets of baskets and the single-consequent rules between them."""
    data = basket_items.filter(F.size("items") > 0).select("items")
    model = FPGrowth(itemsCol="items", minSupport=min_support,
                     minConfidence=min_confidence).fit(data)
    return model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"), F.sort_array("consequent").alias("consequent"),
        "confidence", "support", "lift")


def basket_rules(spark: SparkSession, root: str) -> DataFrame:
    return association_rules(baskets(read_table(spark, root, "store_sales")))


def purchase_sequences(sales: DataFrame) -> DataFrame:
    """Per customer, the item sets of their tickets in (first day, ticket) order."""
    tickets = (sales.filter(F.col("sscustomersk").isNotNull() & F.col("sssolddatesk").isNotNull()
                            & F.col("ssitemsk").isNotNull())
               .groupBy("sscustomersk", "ssticketnumber")
               .agg(F.min("sssolddatesk").alias("day"),
                    F.sort_array(F.collect_set("ssitemsk")).alias("items")))
    return (tickets.groupBy("sscustomersk")
            .agg(F.sort_array(F.collect_list(F.struct("day", "ssticketnumber", "items"))).alias("t"))
            .select("sscustomersk", F.transform("t", lambda x: x["items"]).alias("sequence")))


def sequence_patterns(sequences: DataFrame, min_support: float = 0.01,
                      max_items: int = 3) -> DataFrame:
    """Frequent ordered patterns of item sets with at most ``max_items`` items."""
    found = PrefixSpan(minSupport=min_support, maxPatternLength=max_items,
                       sequenceCol="sequence").findFrequentSequentialPatterns(sequences)
    return found.select(F.transform("sequence", lambda s: F.sort_array(s)).alias("pattern"),
                        F.col("freq").cast("bigint").alias("freq"))


def purchase_sequence_patterns(spark: SparkSession, root: str) -> DataFrame:
    return sequence_patterns(purchase_sequences(read_table(spark, root, "store_sales")))


# ---------------------------------------------------------------- isotonic fit

def decreasing_fit(sales: DataFrame) -> DataFrame:
    """Best non-increasing fit of quantity against unit price, at each observed price."""
    rows = sales.filter(F.col("sssalesprice").isNotNull() & F.col("ssquantity").isNotNull()).select(
        F.col("sssalesprice").alias("x"), F.col("ssquantity").cast("double").alias("y"))
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    model = IsotonicRegression(isotonic=False, featuresCol="features", labelCol="y").fit(data)
    per_x = rows.groupBy("x").agg(F.count(F.lit(1)).alias("rows"))
    fitted = model.transform(VectorAssembler(inputCols=["x"], outputCol="features").transform(per_x))
    return fitted.select("x", "rows", F.col("prediction").alias("fitted"))


def price_quantity_isotonic(spark: SparkSession, root: str) -> DataFrame:
    return decreasing_fit(read_table(spark, root, "store_sales"))


# ---------------------------------------------------------------- review classifier

def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a rating, labelled 1 for ratings 4 and 5, with their tokens."""
    rated = reviews.filter(F.col("rating").isNotNull())
    toks = review_token_lists(rated).select("review_id", "tokens")
    return rated.select("review_id", (F.col("rating") >= 4).cast("int").alias("label")).join(
        toks, "review_id")


def is_test(review_id) -> F.Column:
    """The held-out split: reviews whose id is divisible by five."""
    return review_id % 5 == 0


#: Words are hashed into so many slots at most.
WORD_SLOTS = 1 << 18


def hashed_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and held-out reviews: ``review_id, label, tf`` with the counts of their hashed words.

    Only slots that a training review fills are numbered, as others get no
    weight in any model. So the vectors exchanged in every round of a fit are
    as long as the vocabulary and not as the range of the hash.
    """
    slots = F.transform("tokens", lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_SLOTS)).cast("string"))
    # One more slot, the same in every review, stands for texts without words.
    data = labelled_reviews(reviews).select("review_id", F.col("label").cast("double").alias("label"),
                                            F.concat(slots, F.array(F.lit("text"))).alias("slots"))
    train, test = data.filter(~is_test(F.col("review_id"))), data.filter(is_test(F.col("review_id")))
    counter = CountVectorizer(inputCol="slots", outputCol="tf", vocabSize=WORD_SLOTS + 1, minDF=1).fit(train)
    return counter.transform(train).drop("slots"), counter.transform(test).drop("slots")


def _text_pipeline(reg_param: float = 0.05, elastic_net: float = 0.0) -> Pipeline:
    return Pipeline(stages=[
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=reg_param, elasticNetParam=elastic_net)])


def classify_reviews(reviews: DataFrame) -> DataFrame:
    """Held-out predictions of whether a review is positive, from its words."""
    train, test = hashed_reviews(reviews)
    train.persist()
    model = _text_pipeline().fit(train)
    train.unpersist()
    scored = model.transform(test)
    p1 = vector_to_array("probability")[1]
    return scored.select("review_id", F.col("label").cast("int").alias("label"),
                         p1.alias("probability"), (p1 >= 0.5).cast("int").alias("prediction"))


def review_rating_classifier(spark: SparkSession, root: str) -> DataFrame:
    return classify_reviews(read_table(spark, root, "reviews"))


def binary_scores(pred: DataFrame) -> DataFrame:
    """ROC area (ties count one half), accuracy, precision, recall and F1.

    The ROC area uses the evaluator without binning, so it is the exact
    Mann-Whitney statistic; the other figures are one aggregate.
    """
    spark = pred.sparkSession
    counts = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("prediction") == F.col("label")).cast("int")).alias("right"),
        F.sum(((F.col("prediction") == 1) & (F.col("label") == 1)).cast("int")).alias("tp"),
        F.sum((F.col("prediction") == 1).cast("int")).alias("pp"),
        F.sum((F.col("label") == 1).cast("int")).alias("pos")).first()
    rows = counts["rows"]
    pos = counts["pos"] or 0
    auc = None
    if rows and 0 < pos < rows:
        auc = float(BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC",
            numBins=0).evaluate(pred.select(F.col("probability").cast("double"),
                                            F.col("label").cast("double"))))
    tp, pp = counts["tp"] or 0, counts["pp"] or 0
    accuracy = counts["right"] / rows if rows else None
    precision = tp / pp if pp else None
    recall = tp / pos if pos else None
    f1 = (2 * precision * recall / (precision + recall)
          if precision is not None and recall is not None and (precision + recall) > 0 else None)
    return spark.createDataFrame([(rows, auc, accuracy, precision, recall, f1)],
                                 "rows bigint, auc double, accuracy double, precision double, "
                                 "recall double, f1 double")


def classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    return binary_scores(classify_reviews(read_table(spark, root, "reviews")))


def tune_review_classifier(reviews: DataFrame, folds: int = 3) -> DataFrame:
    """Cross-validated search of the classifier's regularisation; held-out ROC area."""
    spark = reviews.sparkSession
    train, test = hashed_reviews(reviews)
    train.persist()
    pipe = _text_pipeline()
    lr = pipe.getStages()[-1].setMaxIter(50)
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 1.0])
            .addGrid(lr.elasticNetParam, [0.0]).build())
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, seed=SEED, parallelism=2)
    model = cv.fit(train)
    best = max(range(len(grid)), key=lambda i: model.avgMetrics[i])
    chosen = grid[best]
    test_auc = evaluator.evaluate(model.transform(test))
    train.unpersist()
    return spark.createDataFrame(
        [(float(chosen[lr.regParam]), float(chosen[lr.elasticNetParam]),
          float(model.avgMetrics[best]), float(test_auc))],
        "reg_param double, elastic_net double, cv_auc double, test_auc double")


def rating_model_tuning(spark: SparkSession, root: str) -> DataFrame:
    return tune_review_classifier(read_table(spark, root, "reviews"))


def term_association(labelled: DataFrame, top: int = 20,
                     totals: tuple[int, int] | None = None) -> DataFrame:
    """The terms most associated with the positive label by a 2 x 2 chi-squared score.

    Per term, the reviews containing it are counted by label in one grouped
    aggregate; the table's other cells follow from the label totals (two
    scalars). Terms in every review or with an empty margin are skipped.
    """
    if totals is None:
        row = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
        totals = (row["n"], row["p"] or 0)
    n, p = totals
    present = labelled.select("label", F.explode(F.array_distinct("tokens")).alias("term"))
    per_term = present.groupBy("term").agg(F.count(F.lit(1)).alias("t"),
                                           F.sum("label").alias("a"))
    a = F.col("a").cast("double")
    b = (F.col("t") - F.col("a")).cast("double")
    c = F.lit(p) - a
    d = F.lit(n - p) - b
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    stat = F.lit(float(n)) * F.pow(a * d - b * c, 2) / margins
    scored = per_term.filter((F.col("t") < n) & (margins > 0)).select("term", stat.alias("statistic"))
    w = Window.orderBy(F.desc("statistic"), "term")
    return (scored.orderBy(F.desc("statistic"), "term").limit(top)
            .select(F.row_number().over(w).alias("position"), "term", "statistic"))


def review_term_selection(spark: SparkSession, root: str) -> DataFrame:
    reviews = read_table(spark, root, "reviews")
    row = reviews.filter(F.col("rating").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("rating") >= 4).cast("int")).alias("p")).first()
    return term_association(labelled_reviews(reviews), totals=(row["n"], row["p"] or 0))


# ---------------------------------------------------------------- topics, word vectors

def review_topic_mixtures(reviews: DataFrame, k: int = 5, top_terms: int = 8) -> DataFrame:
    """Each review's topic weights and the leading terms of its main topic (LDA).

    Every word counts, also one of a single review, so the model grows with
    the number of distinct words.
    """
    docs = review_token_lists(reviews).select("review_id", "tokens")
    words = docs.select(F.explode("tokens").alias("word")).distinct().count()
    cv = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=max(words, 1), minDF=1).fit(docs)
    counted = cv.transform(docs)
    lda = LDA(k=k, maxIter=20, seed=SEED, featuresCol="counts", optimizer="online").fit(counted)
    # k topics of a few terms each: their words are read off the fitted
    # vocabulary (part of the model on the driver) into a k-row table.
    vocabulary = cv.vocabulary
    spark = reviews.sparkSession
    topics = spark.createDataFrame(
        [(r["topic"], [vocabulary[i] for i in r["termIndices"]])
         for r in lda.describeTopics(top_terms).collect()],
        "topic int, terms array<string>")
    mixed = lda.transform(counted).select(
        "review_id", vector_to_array("topicDistribution").alias("topic_weights"))
    main = F.array_position("topic_weights", F.array_max("topic_weights")) - 1
    return (mixed.withColumn("topic", main.cast("int"))
            .join(F.broadcast(topics), "topic")
            .select("review_id", "topic_weights", "topic", F.col("terms").alias("topic_terms")))


def review_topics(spark: SparkSession, root: str) -> DataFrame:
    return review_topic_mixtures(read_table(spark, root, "reviews"))


#: Reviews that one part of the word-vector model learns from, about.
REVIEWS_PER_PART = 20_000


def word_synonyms(reviews: DataFrame, words: list[str] | None = None, per_word: int = 5,
                  query_words: int = 5) -> DataFrame:
    """Word vectors learned from review tokens and the nearest words to some words.

    Without ``words`` the most frequent tokens are queried (a handful of
    scalars taken from a grouped count).
    """
    spark = reviews.sparkSession
    docs = review_token_lists(reviews).select("tokens")
    # Each part learns on its own and the parts are averaged; their number follows the data, not the cluster.
    parts = docs.count() // REVIEWS_PER_PART + 1
    model = Word2Vec(vectorSize=50, minCount=1, numPartitions=parts, seed=SEED, inputCol="tokens",
                     outputCol="v", maxIter=3).fit(docs)
    if not words:
        counts = word_counts(docs.select(F.concat_ws(" ", "tokens").alias("t")), "t")
        words = [r["word"] for r in counts.filter(F.col("word") != "")
                 .orderBy(F.desc("count"), "word").limit(query_words).collect()]
    vocab = {r["word"] for r in model.getVectors().select("word")
             .filter(F.col("word").isin(words)).collect()}
    rows = []
    for w in words:
        if w in vocab:
            for r in model.findSynonymsArray(w, per_word):
                rows.append((w, r[0], float(r[1])))
    return spark.createDataFrame(rows, "word string, synonym string, similarity double")


def review_word_vectors(spark: SparkSession, root: str) -> DataFrame:
    return word_synonyms(read_table(spark, root, "reviews"))


# ---------------------------------------------------------------- tree regressors

PROFIT_FEATURES = ["ssquantity", "sswholesalecost", "sslistprice", "sssalesprice",
                   "ssextdiscountamt", "sscouponamt"]


def cut_points(models: list) -> list[list[float]]:
    """For each feature, the values at which the fitted trees part the lines."""
    cuts = {cut for model in models for cut in re.findall(r"If \(feature (\d+) <= (\S+)\)", model.toDebugString)}
    return [sorted(float(value) for feature, value in cuts if int(feature) == i) for i in range(len(PROFIT_FEATURES))]


def between_cuts(rows: DataFrame, cuts: list[list[float]]) -> DataFrame:
    """``rows`` with the number of the interval that it lies in, from 0, in place of each feature."""
    # A value equal to a cut belongs below it. A feature without cuts gets one that no tree needs.
    splits = [[-math.inf, *[math.nextafter(c, math.inf) for c in of or [0.0]], math.inf] for of in cuts]
    numbers = [f"{f}_interval" for f in PROFIT_FEATURES]
    cut = Bucketizer(inputCols=PROFIT_FEATURES, outputCols=numbers, splitsArray=splits).transform(rows)
    ordered = {"ml_attr": {"type": "numeric"}}  # else the intervals would be taken for categories without an order
    return cut.select("ssnetprofit", *[F.col(n).alias(f, metadata=ordered) for n, f in zip(numbers, PROFIT_FEATURES)])


def profit_tree_models(sales: DataFrame) -> DataFrame:
    """Held-out error of tree, forest and boosted regressors of net profit.

    Lines are split by ticket number (a stable hash, so a ticket's lines stay
    together) into 80% training and 20% held out.

    Boosting takes over a hundred passes. Trees can't tell lines apart that
    lie between the same cut points, and for squared errors such lines count
    as much as their mean, weighted by their number. So the boosted trees learn
    from one row for each combination of intervals, which are far fewer than
    the lines of a large table. The cut points are those of the other models,
    as all three choose from the same ones.
    """
    spark = sales.sparkSession
    rows = sales.select("ssticketnumber", "ssnetprofit", *PROFIT_FEATURES).na.drop().withColumn(
        "ssquantity", F.col("ssquantity").cast("double"))
    held_out = F.pmod(F.xxhash64("ssticketnumber"), F.lit(5)) == 0
    train, test = (rows.filter(part).drop("ssticketnumber").persist() for part in (~held_out, held_out))
    assembler = VectorAssembler(inputCols=PROFIT_FEATURES, outputCol="features")
    columns = {"featuresCol": "features", "labelCol": "ssnetprofit", "seed": SEED}
    lines = assembler.transform(train)
    models = {
        "decision_tree": DecisionTreeRegressor(maxDepth=8, **columns).fit(lines),
        "random_forest": RandomForestRegressor(numTrees=30, maxDepth=8, **columns).fit(lines),
    }
    cuts = cut_points(list(models.values()))
    merged = between_cuts(train, cuts).groupBy(*PROFIT_FEATURES).agg(
        F.avg("ssnetprofit").alias("ssnetprofit"), F.count(F.lit(1)).cast("double").alias("lines")).persist()
    # Every pass starts a task for each partition, and the passes are many and short.
    boosted = GBTRegressor(maxIter=30, maxDepth=5, weightCol="lines", maxBins=max(map(len, cuts)) + 2, **columns)
    models["gradient_boosted"] = boosted.fit(assembler.transform(merged.coalesce(spark.sparkContext.defaultParallelism)))
    merged.unpersist()
    out = []
    for name, model in models.items():
        pred = model.transform(assembler.transform(between_cuts(test, cuts) if name == "gradient_boosted" else test))
        scores = [RegressionEvaluator(labelCol="ssnetprofit", metricName=m).evaluate(pred)
                  for m in ("rmse", "mae", "r2")]
        out.append((name, *map(float, scores)))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(out, "model string, rmse double, mae double, r2 double")


def profit_tree_regression(spark: SparkSession, root: str) -> DataFrame:
    return profit_tree_models(read_table(spark, root, "store_sales"))
