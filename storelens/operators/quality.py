"""Data-quality and cross-domain summaries of the retail tables.

Late-arriving sale lines (by store and delay), item keys that were corrected
with another brand, and review sentiment next to sales revenue per item.
Each is a grouped aggregate joined to small per-key tables, so hot stores and
items cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import read_table

STORE_SALES_LATE_LINES_SQL = """
SELECT ss.ssstoresk,
       CAST(date_diff('day', CAST(d.ddate AS DATE), CAST(ss.batch_date AS DATE)) AS INT) AS delay_days,
       count(*) AS lines, sum(ss.ssnetpaid) AS revenue
FROM store_sales ss JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
WHERE CAST(ss.batch_date AS DATE) > CAST(d.ddate AS DATE)
GROUP BY 1, 2
"""


def late_lines(sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Lines that arrived in a batch dated after their sale day, per store and delay.

    The delay is whole days between the sale date and the batch date; lines of
    unknown sale days are left out. This sizes how far back a rerun of a
    dated batch has to reach.
    """
    days = date_dim.select("ddatesk", F.to_date("ddate").alias("_day"))
    delay = F.datediff(F.to_date("batch_date"), F.col("_day"))
    return (sales.select("ssstoresk", "sssolddatesk", "batch_date", "ssnetpaid")
            .join(days, F.col("sssolddatesk") == F.col("ddatesk"))
            .withColumn("delay_days", delay)
            .filter(F.col("delay_days") > 0)
            .groupBy("ssstoresk", "delay_days")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("ssnetpaid").alias("revenue")))


def store_sales_late_lines(spark: SparkSession, root: str) -> DataFrame:
    return late_lines(read_table(spark, root, "store_sales"), read_table(spark, root, "date_dim"))


ITEM_BRAND_CORRECTIONS_SQL = """
WITH d AS (SELECT iitemsk, count(*) AS versions,
                  list_sort(list(DISTINCT ibrand) FILTER (WHERE ibrand IS NOT NULL)) AS brands
           FROM item GROUP BY iitemsk HAVING count(*) > 1),
s AS (SELECT ssitemsk, count(*) AS lines FROM store_sales GROUP BY ssitemsk)
SELECT d.iitemsk, d.versions, coalesce(d.brands, []) AS brands, coalesce(s.lines, 0) AS lines
FROM d LEFT JOIN s ON s.ssitemsk = d.iitemsk
"""


def brand_corrections(item: DataFrame, sales: DataFrame) -> DataFrame:
    """Item keys listed more than once, their brands, and the sale lines they touch.

    A repeated item key multiplies every sale line that uses it in a report
    join; this lists the keys and how many lines each affects.
    """
    repeated = (item.groupBy("iitemsk")
                .agg(F.count(F.lit(1)).alias("versions"),
                     F.sort_array(F.collect_set("ibrand")).alias("brands"))
                .filter(F.col("versions") > 1))
    lines = (sales.groupBy("ssitemsk").agg(F.count(F.lit(1)).alias("lines"))
             .join(repeated.select("iitemsk"),
                   F.col("ssitemsk") == F.col("iitemsk"), "left_semi"))
    return (repeated.join(lines, F.col("iitemsk") == F.col("ssitemsk"), "left")
            .select("iitemsk", "versions", "brands",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def item_brand_corrections(spark: SparkSession, root: str) -> DataFrame:
    return brand_corrections(read_table(spark, root, "item"), read_table(spark, root, "store_sales"))


REVIEW_ITEM_RATING_SUMMARY_SQL = """
WITH r AS (SELECT item_sk, count(*) AS reviews, avg(rating) AS mean_rating,
                  avg(CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END) FILTER (WHERE rating IS NOT NULL) AS positive_share
           FROM reviews WHERE item_sk IS NOT NULL GROUP BY item_sk),
s AS (SELECT ssitemsk, sum(ssnetpaid) AS revenue FROM store_sales GROUP BY ssitemsk)
SELECT r.item_sk, r.reviews, r.mean_rating, r.positive_share, s.revenue
FROM r LEFT JOIN s ON s.ssitemsk = r.item_sk
"""


def rating_summary(reviews: DataFrame, sales: DataFrame) -> DataFrame:
    """Per reviewed item: reviews, mean rating, share of positive ratings, revenue."""
    rated = F.col("rating").isNotNull()
    per_item = (reviews.filter(F.col("item_sk").isNotNull()).groupBy("item_sk")
                .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
                     F.avg(F.when(rated, F.when(F.col("rating") >= 4, 1.0).otherwise(0.0)))
                     .alias("positive_share")))
    revenue = sales.groupBy("ssitemsk").agg(F.sum("ssnetpaid").alias("revenue"))
    return (per_item.join(revenue, F.col("item_sk") == F.col("ssitemsk"), "left")
            .select("item_sk", "reviews", "mean_rating", "positive_share", "revenue"))


def review_item_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return rating_summary(read_table(spark, root, "reviews"), read_table(spark, root, "store_sales"))


# ---------------------------------------------------------------- report keys

# Dimension, its key, and the sales column that refers to it.
REPORT_KEYS = [("store", "sstoresk", "ssstoresk"), ("date_dim", "ddatesk", "sssolddatesk"), ("item", "iitemsk", "ssitemsk")]

REPORT_KEY_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT s.batch_date, '{table}' AS dimension, count(*) AS lines, count(*) FILTER (s.{column} IS NULL) AS null_keys,
       count(*) FILTER (s.{column} IS NOT NULL AND d.n IS NULL) AS unknown_keys, coalesce(sum(d.n - 1), 0)::BIGINT AS extra_rows
FROM store_sales s LEFT JOIN (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key}) d ON s.{column} = d.{key}
GROUP BY s.batch_date""" for table, key, column in REPORT_KEYS)


def key_audit(sales: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per batch and report dimension: lines with a null or unknown key, and rows that repeated keys add to the report.

    Lines are counted per batch and key before they meet the dimension.
    """
    parts = []
    for table, key, column in REPORT_KEYS:
        lines = sales.groupBy("batch_date", F.col(column).alias("_key")).agg(F.count("*").alias("n"))
        rows = dimensions[table].groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("rows"))
        parts.append(lines.join(rows, "_key", "left").groupBy("batch_date", F.lit(table).alias("dimension")).agg(
            F.sum("n").alias("lines"), F.sum(F.when(F.col("_key").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
            F.sum(F.when(F.col("_key").isNotNull() & F.col("rows").isNull(), F.col("n")).otherwise(0)).alias("unknown_keys"),
            F.coalesce(F.sum(F.col("n") * (F.col("rows") - 1)), F.lit(0)).alias("extra_rows")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def report_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Why report attributes are empty or lines multiplied, batch by batch."""
    return key_audit(read_table(spark, root, "store_sales"), {t: read_table(spark, root, t) for t, _, _ in REPORT_KEYS})
