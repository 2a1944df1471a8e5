"""Survival times, recommendation scores, classifiers and the distribution test, against direct computations."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import classifiers, rankings, statistics, survival
from storelens.operators.ordering import with_row_numbers
from storelens.sources.tables import read_table


def test_purchase_times(spark):
    members = [(1, datetime(2001, 1, 5, 23)), (2, datetime(2001, 1, 5)), (3, datetime(2001, 1, 9)), (4, datetime(2001, 1, 11))]
    sales = [(1, 3), (1, 7), (1, 8), (2, 4), (9, 10), (None, 5), (3, None), (1, 99)]
    days = [(i, f"2001-01-{i:02}") for i in range(1, 31)]
    times = survival.purchase_times(
        spark.createDataFrame(members, "member_sk bigint, joined_ts timestamp"),
        spark.createDataFrame([(5, 2), (6, 2), (7, None)], "src_member bigint, dst_member bigint"),
        spark.createDataFrame(sales, "sscustomersk bigint, sssolddatesk bigint"), spark.createDataFrame(days, "ddatesk bigint, ddate string"))
    assert {tuple(r) for r in times.collect()} == {(1, False, 3, True), (2, True, 6, False), (3, False, 2, False)}


def test_median_purchase_times(spark):
    # Times drawn for the test from known Weibull distributions and cut off at 400 days.
    rng = np.random.default_rng(3)
    rows = []
    for referred, scale in ((False, 200), (True, 90)):
        for t in np.ceil(scale * rng.weibull(1.6, 1500)):
            rows.append((referred, int(min(t, 400)), bool(t <= 400)))
    got = {r.referred: r for r in survival.median_purchase_times(
        spark.createDataFrame(rows, "referred boolean, days int, bought boolean")).collect()}
    group, y, seen = np.array([(r, math.log(d), b) for r, d, b in rows], dtype=float).T

    def likelihood(p):
        z = (y - p[0] - p[1] * group) / math.exp(p[2])
        return (seen * (z - p[2]) - np.exp(z)).sum()

    p, step = np.array([y.mean(), 0.0, 0.0]), 0.5  # climb by halving steps along the axes
    while step > 1e-6:
        better = max((p + s * step * e for e in np.eye(3) for s in (-1, 1)), key=likelihood)
        p, step = (better, step) if likelihood(better) > likelihood(p) else (p, step / 2)
    for value in (False, True):
        median = math.exp(p[0] + p[1] * value) * math.log(2) ** math.exp(p[2])
        assert got[value].median_days == pytest.approx(median, rel=0.01)
        assert (got[value].members, got[value].bought) == (1500, sum(b for r, _, b in rows if r == value))
    none = spark.createDataFrame([(True, 5, False), (False, 3, True), (False, 9, True)], "referred boolean, days int, bought boolean")
    assert {r.referred: r.median_days is None for r in survival.median_purchase_times(none).collect()} == {True: True, False: False}


def test_ranking_scores_by_hand(spark):
    lists = spark.createDataFrame([(1, [5, 6, 7, 8], [6, 8, 9]), (2, [1, 2], [3]), (3, [], [3])],
                                  "member_sk bigint, recommended array<bigint>, relevant array<bigint>")
    got = {r.member_sk: r for r in rankings.score_rankings(lists).collect()}
    assert got[1].precision_at_10 == 0.2 and got[1].average_precision == pytest.approx((1 / 2 + 2 / 4) / 3)
    gain = 1 / math.log2(3) + 1 / math.log2(5)
    assert got[1].ndcg_at_10 == pytest.approx(gain / (1 + 1 / math.log2(3) + 1 / math.log2(4)))
    assert all(got[i][s] == 0 for i in (2, 3) for s in rankings.SCORES)


def test_recommended_items_are_unseen_and_best_rated(spark, sf001):
    reviews = read_table(spark, sf001, "reviews").where("rating is not null and item_sk is not null")
    got = rankings.ranking_scores(reviews).collect()
    own, items, liked = {}, set(), {}
    for r in reviews.collect():
        if r.review_id % 5:
            own.setdefault(r.member_sk, set()).add(r.item_sk)
            items.add(r.item_sk)
        elif r.rating >= 4:
            liked.setdefault(r.member_sk, set()).add(r.item_sk)
    relevant = {m: sorted(x - own[m]) for m, x in liked.items() if m in own and x - own[m]}
    assert {r.member_sk: r.relevant for r in got} == relevant
    for r in got:
        assert len(set(r.recommended)) == min(10, len(items - own[r.member_sk])) and not set(r.recommended) & own[r.member_sk]


def test_classifiers_tell_held_out_reviews_apart(spark):
    # Reviews made up for the test; one word in three gives the rating away.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(1500):
        good = bool(rng.integers(2))
        told = ["great", "lovely", "perfect"] if good else ["awful", "broken", "poor"]
        words = [told[rng.integers(3)] if rng.random() < 0.33 else f"word{rng.integers(50)}" for _ in range(6)]
        rows.append((i, 5 if good else 2, " ".join(words)))
    rows += [(5000, 5, ""), (5001, None, "great")]
    scored = classifiers.compare_classifiers(spark.createDataFrame(rows, "review_id bigint, rating int, body string"))
    assert scored.count() == 4 * 301 == scored.where("probability between 0 and 1 and prediction = int(probability >= 0.5)").count()
    assert all(r.roc_area > 0.85 for r in classifiers.roc_areas(scored).collect())
    one = spark.createDataFrame([(5, 5, "fine"), (6, 4, "good")], "review_id bigint, rating int, body string")
    assert {r.probability for r in classifiers.compare_classifiers(one).collect()} == {1.0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_largest_gap_of_dwell_times(spark, data_root, folder):
    views = read_table(spark, f"{data_root}/{folder}", "page_views").select("variant", "dwell_ms")
    arms = {v: np.sort([r.dwell_ms for r in views.collect() if r.variant == v and r.dwell_ms is not None and r.dwell_ms == r.dwell_ms])
            for v in "AB"}
    every = np.union1d(*arms.values())
    gap = np.abs(np.subtract(*[np.searchsorted(a, every, side="right") / len(a) for a in arms.values()])).max()
    got = statistics.distribution_test(views).first()
    assert (got.n_a, got.n_b) == (len(arms["A"]), len(arms["B"])) and got.statistic == pytest.approx(gap)
    assert 0 < got.p_value < 1
    none = statistics.distribution_test(views.where("variant = 'A'")).first()
    assert none.n_b == 0 and none.statistic is None and none.p_value is None


def test_tail_probability_of_the_largest_gap():
    direct = lambda z: 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * z * z) for k in range(1, 2000))
    for z in (0.05, 0.3, 0.9, 0.999, 1.0, 1.36, 3.0):
        assert statistics.kolmogorov_tail(z) == pytest.approx(direct(z), abs=1e-9)
    assert statistics.kolmogorov_tail(0) == 1


def test_row_numbers_follow_the_order_in_several_tasks(spark):
    rows = with_row_numbers(spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x")).repartition(7), ["x"])
    assert {(r.x, r.row_number) for r in rows.collect()} == {(i, i + 1) for i in range(5000)}
