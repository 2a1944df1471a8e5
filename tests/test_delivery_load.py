"""Deliveries loaded into the sales once, and merged into the history of items."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.plans import delivery_load, item_history
from storelens.session import fresh_dir
from storelens.sources.tables import read_table


def bag(df):
    return Counter(map(tuple, df.collect()))


LINES = "batch_date string, file_name string, line_no long, line string"


def test_item_versions_follow_the_deliveries(spark):
    def lines(date, *items):
        return [(date, f"batch_{date}/item/a.csv", i, f"{sk}|{name}") for i, (sk, name) in enumerate(items)]

    deliveries = [lines("d1", (1, "a"), (2, "b"), (3, "c"), (1, "a2")), lines("d2", (1, "a2"), (3, "c2"), ("", "x")),
                  lines("d3", (1, "a2"), (2, "b"), (3, "c"))]
    expected = {(1, "d1", None, "a2"), (2, "d1", "d2", "b"), (2, "d3", None, "b"), (3, "d1", "d2", "c"), (3, "d2", "d3", "c2"),
                (3, "d3", None, "c")}

    def merged(*steps):
        path = fresh_dir(spark, "test-item-history")
        for step in steps:
            history = item_history.merge_items(spark, spark.createDataFrame(step, LINES), path)
        rows = history.select("iitemsk", "valid_from", "valid_to", "iitemid").collect()
        assert len(rows) == len(set(rows))
        return set(map(tuple, rows))

    d1, d2, d3 = deliveries
    assert merged(d1 + d2 + d3) == expected
    assert merged(d1, d2, d3) == expected
    assert merged(d1, d1, d1 + d2, d3, d2) == expected


def test_half_written_history_is_ignored(spark):
    path = fresh_dir(spark, "test-item-history")
    os.makedirs(f"{path}/upto=d9")
    rows = [("d1", "batch_d1/item/a.csv", 1, "1|a")]
    assert item_history.merge_items(spark, spark.createDataFrame(rows, LINES), path).count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_shows_every_delivery(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    history = item_history.item_history_merge(spark, root).persist()
    items = item_history.delivered_items(read_table(spark, root, "delivery_dimensions"))
    for date in [r.batch_date for r in items.select("batch_date").distinct().collect()]:
        valid = history.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))
        assert bag(valid.drop("valid_from", "valid_to")) == bag(items.where(F.col("batch_date") == date).select("iitemsk", "item.*"))
