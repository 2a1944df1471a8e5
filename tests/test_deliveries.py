"""Whole deliveries: parsing, reports per batch, lines loaded before, changes between files, and the range layout."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from storelens.sources import deliveries
from storelens.sources.tables import read_table

LINES = "batch_date string, file_name string, line_no bigint, line string"
GOOD = "|".join(["1"] * 10 + ["2"] + ["3.5"] * 12)


def scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix="storelens-test-"), name)


def test_report_joins_only_within_a_delivery(spark):
    # Lines made up for the test.
    def sale(store, day, item, paid):
        return "|".join([day, "", item, "", "", "", "", store, "", "9", "4"] + [""] * 9 + [paid, "", ""])

    sales = [("d1", "batch_d1/store_sales/a.csv", 1, sale("7", "100", "5", "1.5")), ("d1", "batch_d1/store_sales/a.csv", 2, ""),
             ("d2", "batch_d2/store_sales/a.csv", 1, sale("7", "100", "5", "2.5")), ("d2", "batch_d2/store_sales/b.csv", 1, "x|y")]
    dims = [("d1", "batch_d1/store/a.csv", 1, '7|S||||" North | West "'), ("d2", "batch_d2/store/a.csv", 1, "7|S||||South"),
            ("d1", "batch_d1/date_dim/a.csv", 1, "100|||||| 2001"), ("d2", "batch_d2/date_dim/a.csv", 1, "100||||||2001"),
            ("d1", "updated/batch_d1/item/a.csv", 1, "5||||||||brand a"), ("d1", "updated/batch_d1/item/b.csv", 1, "5||||||||brand b"),
            ("d1", "updated/batch_d1/item/b.csv", 2, "iitemsk|iitemid")]
    got = deliveries.delivery_report(spark.createDataFrame(sales, LINES), spark.createDataFrame(dims, LINES)).collect()
    assert Counter(map(tuple, got)) == Counter([
        (" North | West ", 4, 1.5, None, "brand a", "d1"), (" North | West ", 4, 1.5, None, "brand b", "d1"),
        ("South", 4, 2.5, 2001, None, "d2"), (None, None, None, None, None, "d2")])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changed_dimension_lines(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "delivery_dimensions")
    rows = sorted((r.file_name, r.line_no, r.batch_date, r.line) for r in lines.collect())
    tables, before = defaultdict(lambda: defaultdict(list)), None
    for name, number, date, line in rows:
        if not line or before != (name, number - 1, line):
            tables[name.split("/")[-2]][date].append(line)
        before = (name, number, line)
    want = set()
    for table, dates in tables.items():
        order = sorted(dates)
        for old, new in zip(order, order[1:]):
            for i in range(max(len(dates[old]), len(dates[new]))):
                pair = tuple(dates[d][i] if i < len(dates[d]) else None for d in (old, new))
                if pair[0] != pair[1]:
                    want.add((table, new, i + 1, *pair))
    got = deliveries.changed_lines(lines.repartition(5)).collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want
