"""The raw feed as queries: every line parsed, and the rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.session import fresh_dir
from storelens.sources.feed import parse_feed, split_accepted
from storelens.sources.tables import read_table


def sales_feed_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty feed line as a typed row with its ``corrupt`` flag."""
    return parse_feed(read_table(spark, root, "sales_feed"))


def quarantine(feed: DataFrame, accepted_path: str, rejects_path: str) -> DataFrame:
    """Write accepted lines as typed sales rows and rejected ones with their raw text; return the rejects.

    Both tables are replaced as a whole.
    """
    accepted, rejected = split_accepted(feed)
    accepted.write.mode("overwrite").parquet(accepted_path)
    rejected.write.mode("overwrite").parquet(rejects_path)
    return feed.sparkSession.read.schema(rejected.schema).parquet(rejects_path)


def sales_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed's accepted lines, set the rejected ones aside and return them."""
    base = fresh_dir(spark, "sales_feed_quarantine")
    return quarantine(read_table(spark, root, "sales_feed"), f"{base}/accepted", f"{base}/rejects")
