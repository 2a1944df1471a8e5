"""The history of the item dimension: what every item looked like in which deliveries.

Each merge writes the whole history to a new folder ``upto=<latest delivery>``
and leaves the older ones alone, so a merge that fails midway loses nothing
and one that is repeated finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.session import folder_names, fresh_dir
from storelens.sources.batch_files import ITEM_DDL
from storelens.sources.deliveries import read_delivered
from storelens.sources.tables import read_table

ATTRIBUTES_DDL = ITEM_DDL.removeprefix("iitemsk BIGINT, ")
ATTRIBUTES = [field.split()[0] for field in ATTRIBUTES_DDL.split(", ")]
HISTORY_DDL = f"iitemsk BIGINT, valid_from STRING, valid_to STRING, {ATTRIBUTES_DDL}"
DONE = "_SUCCESS"


def read_history(spark: SparkSession, path: str) -> tuple[str | None, DataFrame]:
    """The latest delivery merged below ``path``, if any, and the history up to it."""
    merged = [n.removeprefix("upto=") for n in folder_names(spark, path)
              if n.startswith("upto=") and DONE in folder_names(spark, f"{path}/{n}")]
    if not merged:
        return None, spark.createDataFrame([], HISTORY_DDL)
    return max(merged), spark.read.schema(HISTORY_DDL).parquet(f"{path}/upto={max(merged)}")


def delivered_items(lines: DataFrame) -> DataFrame:
    """``batch_date, iitemsk, item`` for every item of each delivery; of repeated keys the last line holds."""
    items = read_delivered(lines, "item", ("batch_date", "file_name", "line_no")).where("iitemsk is not null")
    return items.groupBy("batch_date", "iitemsk").agg(
        F.max_by(F.struct(*ATTRIBUTES), F.struct("file_name", "line_no")).alias("item"))


def merge_items(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Merge the item lines of whole deliveries into the history below ``path`` and return it.

    A version lasts from the first delivery that shows it to the next one in
    which the item is changed or missing; ``valid_to`` is null if there is
    none. Deliveries up to the latest one merged before are passed over.
    """
    known, history = read_history(spark, path)
    lines = lines if known is None else lines.where(F.col("batch_date") > known)
    items = delivered_items(lines)
    dates = sorted(r.batch_date for r in items.select("batch_date").distinct().collect())  # one per delivery
    if not dates:
        return history
    # Deliveries are numbered from 1; what was valid before has number 0.
    numbers = spark.createDataFrame([(d, i) for i, d in enumerate(dates, 1)], "batch_date string, nth int")
    current = history.where("valid_to is null").select("iitemsk", F.lit(0).alias("nth"), "valid_from", F.struct(*ATTRIBUTES).alias("item"))
    seen = current.unionByName(items.join(F.broadcast(numbers), "batch_date").select(
        "iitemsk", "nth", F.col("batch_date").alias("valid_from"), "item"))
    order = Window.partitionBy("iitemsk").orderBy("nth")
    goes_on = (F.lag("nth").over(order) == F.col("nth") - 1) & F.lag("item").over(order).eqNullSafe(F.col("item"))
    versions = seen.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn(
        "version", F.sum("begins").over(order)).groupBy("iitemsk", "version").agg(
        F.min_by("valid_from", "nth").alias("valid_from"), F.min_by("item", "nth").alias("item"), F.max("nth").alias("last"))
    ends = numbers.select((F.col("nth") - 1).alias("last"), F.col("batch_date").alias("valid_to"))
    versions = versions.join(F.broadcast(ends), "last", "left").select("iitemsk", "valid_from", "valid_to", "item.*")
    history.where("valid_to is not null").unionByName(versions).write.mode("overwrite").parquet(f"{path}/upto={dates[-1]}")
    return read_history(spark, path)[1]


def item_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """All deliveries merged into a new history."""
    return merge_items(spark, read_table(spark, root, "delivery_dimensions"), fresh_dir(spark, "item_history"))
