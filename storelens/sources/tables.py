"""Readers for the retail tables and the column layouts they share.

Every table lives as Parquet under one root folder, ``<root>/<name>.parquet``.
Readers only declare the scan; Catalyst prunes columns and pushes filters into
it, so callers select what they need and nothing else is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 23 fact columns in source order, as delivered in the raw feed.
SALES_ID_COLUMNS = [
    "sssolddatesk", "sssoldtimesk", "ssitemsk", "sscustomersk", "sscdemosk",
    "sshdemosk", "ssaddrsk", "ssstoresk", "sspromosk", "ssticketnumber",
]
SALES_QUANTITY_COLUMN = "ssquantity"
SALES_MONEY_COLUMNS = [
    "sswholesalecost", "sslistprice", "sssalesprice", "ssextdiscountamt",
    "ssextsalesprice", "ssextwholesalecost", "ssextlistprice", "ssexttax",
    "sscouponamt", "ssnetpaid", "ssnetpaidinctax", "ssnetprofit",
]
SALES_COLUMNS = SALES_ID_COLUMNS + [SALES_QUANTITY_COLUMN] + SALES_MONEY_COLUMNS


def sales_type(name: str) -> T.DataType:
    """Spark type of a fact column: ids are bigint, quantity int, money double."""
    if name in SALES_ID_COLUMNS:
        return T.LongType()
    if name == SALES_QUANTITY_COLUMN:
        return T.IntegerType()
    return T.DoubleType()


SALES_SCHEMA = T.StructType(
    [T.StructField(c, sales_type(c), True) for c in SALES_COLUMNS])

# Columns whose timestamps are event or arrival times; the files store them
# without a zone (UTC wall clock), streams need zoned timestamps.
TIMESTAMP_COLUMNS = {
    "page_views": ["view_ts", "arrival_ts"],
    "report_messages": ["msg_ts"],
    "members": ["joined_ts"],
    "referrals": ["referred_ts"],
    "reviews": ["review_ts"],
    "events": ["ts"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Timestamps in the tables are UTC wall-clock values; reading them, and
    deriving hours, weekdays and event-time windows from them, must not
    depend on where the cluster runs.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table. Zone-less timestamps become UTC ``timestamp`` values."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    return with_zoned_timestamps(df)


def with_zoned_timestamps(df: DataFrame) -> DataFrame:
    """Cast every TIMESTAMP_NTZ column to TIMESTAMP (read as UTC wall clock)."""
    ntz = [f.name for f in df.schema.fields
           if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast(T.TimestampType()) for c in ntz})


def table_schema(spark: SparkSession, root: str, name: str) -> T.StructType:
    """Schema of a table after timestamp conversion, for stream readers."""
    return read_table(spark, root, name).schema


class Tables:
    """Convenience accessor: ``Tables(spark, root).store_sales`` and so on."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
