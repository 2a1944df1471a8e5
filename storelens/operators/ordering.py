"""Totals and row numbers along an order that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import stored


def with_running_totals(df: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """``df`` with running totals of columns along ``order``: ``totals`` maps new names to columns.

    Rows are dealt to tasks by ranges of the order. A running total is that of
    the row's range up to the row, plus the sums of the ranges before it. Rows
    that are equal in ``order`` are added one after another, in any order.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranges.groupBy("_range").agg(*[F.sum(c).alias(f"_{new}") for new, c in totals.items()])
    # One row per range.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_range", *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in totals])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(sums, "_range").withColumns(
        {new: F.sum(c).over(within) + F.col(f"_{new}") for new, c in totals.items()}).drop("_range", *[f"_{new}" for new in totals])


def with_row_numbers(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """``df`` with its rows numbered 1, 2, 3 and so on along ``order``."""
    return with_running_totals(df.withColumn("_one", F.lit(1).cast("long")), order, {name: "_one"}).drop("_one")
