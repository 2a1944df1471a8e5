"""Tree and Bayes classifiers of positive reviews, compared on the same held-out reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.models import SEED, is_test, labelled_reviews
from storelens.session import fresh_dir, stored
from storelens.sources.tables import read_table

#: Slots that words are hashed into, and how many of them the trees look at: those that tell most about the label.
WORD_SLOTS = 1 << 14
TREE_WORDS = 200


def classifiers() -> dict:
    """The compared models; trees read the selected words, the Bayes model reads all."""
    trees = {"featuresCol": "selected", "seed": SEED}
    return {
        "tree": DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=5, **trees),
        "forest": RandomForestClassifier(numTrees=50, maxDepth=8, **trees),
        "boosted": GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, **trees),
        "bayes": NaiveBayes(featuresCol="words", smoothing=1.0),
    }


def compare_classifiers(reviews: DataFrame) -> DataFrame:
    """``model, review_id, label, probability, prediction`` of every model for every held-out review.

    Reviews without words get what the model says of an empty text. When all
    training reviews have one label, that label is certain for every model.
    """
    data = HashingTF(inputCol="tokens", outputCol="words", numFeatures=WORD_SLOTS).transform(
        labelled_reviews(reviews).withColumn("label", F.col("label").cast("double")))
    data = stored(data.select("review_id", "label", "words"), "review-words")
    train, test = data.where(~is_test(F.col("review_id"))), data.where(is_test(F.col("review_id")))
    labels = [r["label"] for r in train.select("label").distinct().collect()]  # two at most
    if len(labels) < 2:
        sure = F.lit(labels[0] if labels else 0.5)
        scored = [test.select(F.lit(name).alias("model"), "review_id", "label", sure.alias("p")) for name in classifiers()]
    else:
        selector = UnivariateFeatureSelector(featuresCol="words", labelCol="label", outputCol="selected", selectionMode="numTopFeatures")
        selector = selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(TREE_WORDS).fit(train)
        train, test = stored(selector.transform(train), "review-words"), selector.transform(test)
        scored = [model.fit(train).transform(test).select(
            F.lit(name).alias("model"), "review_id", "label", vector_to_array("probability")[1].alias("p"))
            for name, model in classifiers().items()]
    return reduce(DataFrame.unionByName, scored).select(
        "model", "review_id", F.col("label").cast("int").alias("label"), F.col("p").alias("probability"),
        (F.col("p") >= 0.5).cast("int").alias("prediction"))


def roc_areas(scored: DataFrame) -> DataFrame:
    """``model, roc_area``: each model's area under the ROC curve."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0)
    rows = [(name, float(evaluator.evaluate(scored.where(F.col("model") == name)))) for name in classifiers()]
    return scored.sparkSession.createDataFrame(rows, "model string, roc_area double")


def rating_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of all models; their ROC areas are written beside them, in ``roc_areas``."""
    base = fresh_dir(spark, "rating_classifier_comparison")
    compare_classifiers(read_table(spark, root, "reviews")).write.parquet(f"{base}/predictions")
    scored = spark.read.parquet(f"{base}/predictions")
    roc_areas(scored).write.parquet(f"{base}/roc_areas")
    return scored
