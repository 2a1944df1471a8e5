"""Models updated batch by batch over a stream: k-means of page dwell times.

The model is a small table (cluster, center, weight) versioned by
micro-batch id. Each batch reads the version left by the batches before it,
assigns its points to the nearest centre, and writes the decayed update
(the forgetful k-means update rule): with decay a,

    weight' = a * weight + n_batch
    center' = (a * weight * center + sum_batch) / weight'

Because a batch reads only earlier versions and overwrites its own, a batch
replayed after a failure produces the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.session import fresh_dir
from storelens.streaming.runner import BATCH_COLUMN, run_available, stream_table, write_batch

MODEL_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()), T.StructField("center", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])


def _previous_model(spark: SparkSession, path: str, batch_id: int) -> list[tuple]:
    try:
        df = spark.read.schema(T.StructType(
            MODEL_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    earlier = df.filter(F.col(BATCH_COLUMN) < batch_id)
    last = earlier.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return []
    rows = earlier.filter(F.col(BATCH_COLUMN) == last).orderBy("cluster").collect()
    return [(r["cluster"], r["center"], r["weight"]) for r in rows]


def update_model(batch: DataFrame, batch_id: int, path: str, column: str, k: int,
                 decay: float) -> None:
    spark = batch.sparkSession
    points = batch.filter(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("x"))
    model = _previous_model(spark, path, batch_id)
    if not model:
        probs = [(i + 0.5) / k for i in range(k)]
        q = points.agg(F.percentile_approx("x", probs, 10000)).first()[0]
        if q is None:
            return
        model = [(i, float(c), 0.0) for i, c in enumerate(q)]
    centres = F.array(*[F.lit(c) for _, c, _ in model])
    nearest = F.array_min(F.transform(
        centres, lambda c, i: F.struct(F.abs(F.col("x") - c).alias("d"), i.alias("i"))))["i"]
    stats = {r["i"]: (r["n"], r["s"]) for r in points.groupBy(nearest.alias("i")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("s")).collect()}
    updated = []
    for cluster, centre, weight in model:
        n, s = stats.get(cluster, (0, 0.0))
        new_weight = decay * weight + n
        new_centre = (decay * weight * centre + s) / new_weight if new_weight > 0 else centre
        updated.append((cluster, float(new_centre), float(new_weight)))
    write_batch(spark.createDataFrame(updated, MODEL_SCHEMA), path, batch_id)


def streaming_kmeans(stream: DataFrame, column: str, model_path: str, checkpoint: str,
                     k: int = 3, decay: float = 0.5) -> None:
    writer = stream.writeStream.foreachBatch(
        lambda b, i: update_model(b, i, model_path, column, k, decay))
    run_available(writer, checkpoint)


def latest_model(spark: SparkSession, model_path: str) -> DataFrame:
    df = spark.read.schema(T.StructType(
        MODEL_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])).parquet(model_path)
    last = df.agg(F.max(BATCH_COLUMN)).first()[0]
    return df.filter(F.col(BATCH_COLUMN) == last).select(
        "cluster", "center", "weight", F.col(BATCH_COLUMN).alias("last_batch"))


def streaming_dwell_kmeans(spark: SparkSession, root: str, k: int = 3,
                           decay: float = 0.5) -> DataFrame:
    """Centres of page dwell time after the whole view stream, older batches decayed."""
    base = fresh_dir(spark, "streaming_dwell_kmeans")
    streaming_kmeans(stream_table(spark, root, "page_views"), "dwell_ms", f"{base}/model",
                     f"{base}/checkpoint", k, decay)
    return latest_model(spark, f"{base}/model")
