"""Relational jobs without SQL oracles, against direct Python versions."""

import hashlib
import math
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

from storelens.operators import relational as R
from storelens.sources.tables import SALES_COLUMNS, SALES_ID_COLUMNS, read_table
from tests.oracle import assert_same_bag, spark_rows


def key(name):
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_one_edit_pairs_match_all_pairs(spark, odd, sf001):
    for root in (odd, sf001):
        people = [(r.member_sk, key(r.display_name)) for r in read_table(spark, root, "members").collect()
                  if r.display_name is not None]
        want = []
        for (a, ka), (b, kb) in combinations(sorted(people), 2):
            d = levenshtein(ka, kb) if abs(len(ka) - len(kb)) <= 1 else 2
            if d <= 1:
                want.append((a, b, d))
        assert_same_bag(spark_rows(R.member_duplicate_candidates(spark, root)), want)


def test_one_edit_pairs_on_made_up_names(spark):
    # made-up display names for the test
    df = spark.createDataFrame(
        [(1, "Anna Lee"), (2, " anna  LEE "), (3, "Ana Lee"), (4, "Anne Lee"), (5, "Café"),
         (6, "Café"), (7, "Bob"), (8, None), (9, ""), (10, "a")],
        "member_sk bigint, display_name string")
    got = {(r.member_a, r.member_b): r.distance for r in R.one_edit_pairs(df, "member_sk", "display_name").collect()}
    assert got == {(1, 2): 0, (1, 3): 1, (1, 4): 1, (2, 3): 1, (2, 4): 1, (5, 6): 0, (9, 10): 1}


def test_fingerprints(spark, odd):
    rows = read_table(spark, odd, "store_sales").collect()
    want = Counter()
    tickets = {}
    for r in rows:
        parts = []
        for c in SALES_COLUMNS:
            v = r[c]
            if v is None:
                parts.append("")
            elif c in SALES_ID_COLUMNS or c == "ssquantity":
                parts.append(str(v))
            else:
                parts.append(str(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
        fp = hashlib.sha256("|".join(parts).encode()).hexdigest()
        want[fp] += 1
        tickets[fp] = r.ssticketnumber
    got = spark_rows(R.sales_row_fingerprint(spark, odd))
    assert_same_bag(got, [(fp, tickets[fp], n) for fp, n in want.items()])


def test_stratified_sample_bounds_and_repeatability(spark, sf001):
    sales = read_table(spark, sf001, "store_sales")
    a = R.stratified_sample(sales, seed=5)
    b = R.stratified_sample(sales, seed=5)
    assert_same_bag(spark_rows(a), spark_rows(b))
    sizes = Counter(r.ssstoresk for r in sales.select("ssstoresk").collect())
    kept = Counter(r.ssstoresk for r in a.select("ssstoresk").collect())
    assert None not in kept
    for store, n in sizes.items():
        if store is not None:
            assert abs(kept[store] - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    assert not (Counter(spark_rows(a)) - Counter(spark_rows(sales)))


def test_store_name_variants(spark, odd):
    stores = read_table(spark, odd, "store").collect()
    by_id = {}
    for r in stores:
        by_id.setdefault(r.sstoreid, []).append(r)
    want = []
    for sid, rs in by_id.items():
        current = [r.sstorename for r in rs if r.srecenddate is None]
        names = sorted({r.sstorename for r in rs if r.sstorename is not None})
        keys = {key(n) for n in names}
        ck = key(current[0]) if current and current[0] is not None else None
        want.append((sid, ck, len(rs), names, len(keys)))
    assert_same_bag(spark_rows(R.store_name_variants(spark, odd)), want)


def test_stratified_sample_does_not_depend_on_file_splits(spark, sf001):
    kept = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "200k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            kept.append(spark_rows(R.stratified_sales_sample(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert_same_bag(kept[0], kept[1])


def test_deletions_of_names_are_not_broadcast(spark):
    # made-up display names for the test
    df = spark.createDataFrame([(1, "Aab"), (2, "Ab"), (3, "Acb"), (4, "Ab")], "member_sk bigint, display_name string")
    pairs = R.one_edit_pairs(df, "member_sk", "display_name")
    assert sorted(map(tuple, pairs.collect())) == [(1, 2, 1), (1, 3, 1), (1, 4, 1), (2, 3, 1), (2, 4, 0), (3, 4, 1)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
