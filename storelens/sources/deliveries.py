"""Whole deliveries as raw lines: a batch's sales files and the dimension files sent with them.

The folder that holds a file names its table (``batch_<date>/<table>/<file>``),
and each table has its fixed columns. A batch is only ever joined with the
dimensions delivered in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.ordering import with_row_numbers
from storelens.session import stored
from storelens.sources.batch_files import SCHEMAS
from storelens.sources.feed import typed_lines
from storelens.sources.tables import read_table


def delivered_table(file_name: Column) -> Column:
    """The table that a delivered file belongs to."""
    return F.element_at(F.split(file_name, "/"), -2)


def read_delivered(lines: DataFrame, table: str, keep: tuple[str, ...] = ("batch_date",)) -> DataFrame:
    """The columns ``keep`` and the typed columns of all delivered lines of ``table``."""
    schema = SCHEMAS[table]
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    own = lines.filter(delivered_table(F.col("file_name")) == table)
    return typed_lines(own.select(*keep, "line"), schema)


def delivery_report(sales_lines: DataFrame, dimension_lines: DataFrame) -> DataFrame:
    """The sales report of each delivered batch: every sale row with the matching dimension rows of its batch.

    A null or unknown key gives null attributes, and a key delivered several
    times multiplies the row.
    """
    report = read_delivered(sales_lines, "store_sales").select(
        "batch_date", "ssstoresk", "sssolddatesk", "ssitemsk", "ssquantity", "ssnetpaid")
    for table, key, dimension_key, column in (("store", "ssstoresk", "sstoresk", "sstorename"),
                                              ("date_dim", "sssolddatesk", "ddatesk", "dyear"),
                                              ("item", "ssitemsk", "iitemsk", "ibrand")):
        dimension = read_delivered(dimension_lines, table).select(
            F.col("batch_date").alias("_batch"), F.col(dimension_key).alias("_key"), column)
        report = report.join(dimension, (F.col("batch_date") == F.col("_batch")) & (F.col(key) == F.col("_key")),
                             "left").drop("_batch", "_key")
    return report.select(
        F.col("sstorename").alias("Store"), F.col("ssquantity").alias("quantity"), F.col("ssnetpaid").alias("Revenue"),
        F.col("dyear").alias("year"), F.col("ibrand").alias("brand"), "batch_date")


# ---------------------------------------------------------------- changes between deliveries

def numbered_lines(lines: DataFrame) -> DataFrame:
    """``table_name, batch_date, place, line``: the lines of each delivered table numbered without gaps.

    Lines go by file and line number, however the files were split for
    reading. A line repeated right after itself is left out first.
    """
    lines = lines.withColumn("table_name", delivered_table(F.col("file_name")))
    before = lines.select("file_name", (F.col("line_no") + 1).alias("line_no"), "line").where("line != ''")
    lines = lines.join(before, ["file_name", "line_no", "line"], "left_anti")
    rows = with_row_numbers(lines.select("table_name", "batch_date", "file_name", "line_no", "line"),
                            ["table_name", "batch_date", "file_name", "line_no"])
    first = rows.groupBy("table_name", "batch_date").agg(F.min("row_number").alias("first"))
    return rows.join(first, ["table_name", "batch_date"]).select(
        "table_name", "batch_date", (F.col("row_number") - F.col("first") + 1).alias("place"), "line")


def changed_lines(lines: DataFrame) -> DataFrame:
    """Places at which a delivered table differs from the delivery before, with both lines."""
    rows = stored(numbered_lines(lines), "numbered-lines")
    # One row per table and delivery.
    following = rows.select("table_name", "batch_date").distinct().withColumn(
        "next", F.lead("batch_date").over(Window.partitionBy("table_name").orderBy("batch_date")))
    old = rows.join(following.where("next is not null"), ["table_name", "batch_date"]).select(
        "table_name", F.col("next").alias("batch_date"), "place", F.col("line").alias("old_line"))
    later = following.select("table_name", F.col("next").alias("batch_date"))
    new = rows.join(later, ["table_name", "batch_date"], "left_semi").withColumnRenamed("line", "new_line")
    return old.join(new, ["table_name", "batch_date", "place"], "full").where(~F.col("old_line").eqNullSafe(F.col("new_line")))


def delivery_dimension_diff(spark: SparkSession, root: str) -> DataFrame:
    return changed_lines(read_table(spark, root, "delivery_dimensions"))
