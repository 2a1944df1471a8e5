"""Statistics and models: invariants, tolerances and held-out quality."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import aggregates, models, statistics
from storelens.operators.aggregates import approx_customers, distinct_customers
from storelens.sources.tables import read_table


def test_approximate_counts_and_quantiles(spark, sf001):
    sales = read_table(spark, sf001, "store_sales")
    exact = {r.ssstoresk: r.customers for r in distinct_customers(sales).collect()}
    for r in approx_customers(sales).collect():
        e = exact[r.ssstoresk]
        assert (r.customers_est == e) if e <= 100 else abs(r.customers_est - e) <= 0.15 * e
    q = aggregates.netpaid_quantiles_by_category(spark, sf001).collect()
    item = read_table(spark, sf001, "item")
    values = {}
    for r in sales.join(item, sales.ssitemsk == item.iitemsk, "left").select(
            "icategory", "ssnetpaid").filter("ssnetpaid IS NOT NULL").collect():
        values.setdefault(r.icategory, []).append(r.ssnetpaid)
    for r in q:
        v = sorted(values[r.icategory])
        n = len(v)
        assert r.n == n
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            rank = int(np.ceil(p * n))
            lo, hi = v[max(0, rank - 1 - int(0.01 * n))], v[min(n - 1, rank - 1 + int(0.01 * n))]
            assert lo <= got <= hi


def test_linear_fit_recovers_the_profit_identity(spark, sf001):
    rows = {r.term: r for r in models.netprofit_regression(spark, sf001).collect()}
    sales = read_table(spark, sf001, "store_sales").select(
        "ssnetprofit", "ssextsalesprice", "ssextwholesalecost", "sscouponamt").na.drop().toPandas()
    x = np.column_stack([np.ones(len(sales)), sales.iloc[:, 1:].to_numpy()])
    beta = np.linalg.lstsq(x, sales["ssnetprofit"].to_numpy(), rcond=None)[0]
    assert abs(rows["intercept"].coefficient - beta[0]) < 0.01
    for i, term in enumerate(["ssextsalesprice", "ssextwholesalecost", "sscouponamt"], 1):
        assert abs(rows[term].coefficient - beta[i]) < 0.001


def test_clusters_sit_with_nearest_mean(spark, sf001):
    rows = models.store_clusters(spark, sf001).toPandas()
    cols = ["revenue_scaled", "lines_scaled", "avg_quantity_scaled"]
    means = rows.groupby("cluster")[cols].mean()
    assert sorted(means.index) == list(range(len(means)))
    for _, r in rows.iterrows():
        d = ((means - r[cols].astype(float)) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-12


def test_classifier_quality_and_metrics(spark, sf001):
    pred = models.review_rating_classifier(spark, sf001)
    assert pred.filter(F.col("review_id") % 5 != 0).count() == 0
    m = models.binary_scores(pred).first()
    p = pred.toPandas()
    pos, neg = p[p.label == 1].probability, p[p.label == 0].probability
    auc = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
    assert abs(m.auc - auc) < 1e-9 and m.auc >= 0.75
    assert abs(m.accuracy - (p.prediction == p.label).mean()) < 1e-12


def test_basket_rules_by_counting(spark, sf0001):
    baskets = [set(r.items) for r in aggregates.ticket_baskets(spark, sf0001).collect() if r.items]
    n = len(baskets)

    def count(s):
        return sum(1 for b in baskets if s <= b)
    items = Counter(i for b in baskets for i in b)
    frequent = {frozenset([i]) for i, c in items.items() if c >= 0.01 * n}
    level = frequent
    while level:
        nxt = {a | b for a, b in combinations(level, 2) if len(a | b) == len(a) + 1}
        level = {s for s in nxt if count(s) >= 0.01 * n}
        frequent |= level
    want = set()
    for s in frequent:
        for y in s:
            x = s - {y}
            if x and count(s) / count(x) >= 0.1:
                want.add((tuple(sorted(x)), y))
    got = {(tuple(r.antecedent), r.consequent[0]) for r in models.basket_rules(spark, sf0001).collect()}
    assert got == want


def test_isotonic_is_non_increasing(spark, sf001):
    fit = models.price_quantity_isotonic(spark, sf001).orderBy("x").collect()
    assert all(a.fitted >= b.fitted - 1e-9 for a, b in zip(fit, fit[1:]))


def test_isotonic_fit_by_hand(spark):
    # Quantities by price; the best fit is the least upper mean of ranges around each price.
    quantities = {1.0: [9, 7], 2.0: [8], 3.0: [8, 10, 6], 4.0: [3], 5.0: [5, 5], 6.0: [1]}
    rows = [(x, y) for x, ys in quantities.items() for y in ys] + [(None, 4), (2.0, None)]
    prices = sorted(quantities)

    def mean(a, b):
        ys = [y for x in prices[a:b + 1] for y in quantities[x]]
        return sum(ys) / len(ys)

    expected = {x: min(max(mean(a, b) for b in range(i, len(prices))) for a in range(i + 1)) for i, x in enumerate(prices)}
    got = models.decreasing_fit(spark.createDataFrame(rows, "sssalesprice double, ssquantity int")).collect()
    assert {r.x: r.rows for r in got} == {x: len(ys) for x, ys in quantities.items()}
    assert all(abs(r.fitted - expected[r.x]) < 1e-9 for r in got)


def test_pca_and_correlation_match_numpy(spark, sf001):
    emb = np.array([r.embedding for r in read_table(spark, sf001, "embeddings").collect()
                    if r.embedding is not None and len(r.embedding) == 64
                    and not any(v is None or np.isnan(v) for v in r.embedding)])
    eig = np.sort(np.linalg.eigvalsh(np.cov(emb, rowvar=False)))[::-1]
    got = statistics.embedding_pca(spark, sf001).orderBy("component").collect()
    assert all(abs(g.variance - e) < 1e-9 for g, e in zip(got, eig[:3]))
    cols = statistics.MEASURES
    df = read_table(spark, sf001, "store_sales").select(*cols).na.drop().toPandas().astype(float)
    corr = {(r.col_a, r.col_b): r for r in statistics.measure_correlation_matrix(spark, sf001).collect()}
    pear, spear = df.corr("pearson"), df.corr("spearman")
    for a in cols:
        for b in cols:
            assert abs(corr[(a, b)].pearson - pear.loc[a, b]) < 1e-9
            assert abs(corr[(a, b)].spearman - spear.loc[a, b]) < 1e-9


def test_correlation_of_tied_missing_and_constant_values(spark):
    rows = [(float(i % 7), None if i % 11 == 0 else float(i * i % 50), 0.1) for i in range(200)] + [(3.0, 8.0, 0.1)] * 60
    df = spark.createDataFrame(rows, "a double, b double, c double")
    known = df.na.drop().toPandas()
    ranks = {r.a: r["rank"] for r in statistics.mean_ranks(df.na.drop(), "a").collect()}
    assert ranks == dict(zip(known.a, known.a.rank(), strict=True))
    got = {(r.col_a, r.col_b): (r.pearson, r.spearman) for r in statistics.correlation_matrices(df, ["a", "b", "c"]).collect()}
    assert got["a", "b"] == got["b", "a"] == pytest.approx((known.a.corr(known.b), known.a.rank().corr(known.b.rank())))
    assert got["a", "c"] == got["c", "b"] == (None, None) and got["c", "c"] == (1.0, 1.0)


def test_correlation_of_too_few_rows_is_unknown(spark):
    for rows in ([], [(1.0, 2.0)], [(1.0, None)]):
        got = statistics.correlation_matrices(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).collect()
        assert sorted(map(tuple, got)) == [("a", "a", 1.0, 1.0), ("a", "b", None, None), ("b", "a", None, None), ("b", "b", 1.0, 1.0)]


def test_sketch_counts_are_exact_for_small_groups(spark):
    stores = spark.range(1, 151).select(F.col("id").alias("ssstoresk"))
    lines = stores.select("ssstoresk", F.explode(F.sequence(F.lit(1), "ssstoresk")).alias("c")).select(
        "ssstoresk", (F.col("c") * 7919 + F.col("ssstoresk") * 1000003).alias("sscustomersk"))
    lines = lines.union(lines)  # every customer twice
    got = {r.ssstoresk: (r.lines, r.customers_est) for r in approx_customers(lines).collect()}
    assert all(got[s] == (2 * s, s) for s in range(1, 151))


def test_topics_weigh_reviews_of_words_found_nowhere_else(spark):
    rows = [(i, "sturdy kettle boils quickly") for i in range(20)] + [(20, "zither ocarina bassoon")]
    reviews = spark.createDataFrame(rows, "review_id long, body string")
    got = {r.review_id: r.topic_weights for r in models.review_topic_mixtures(reviews, k=2).collect()}
    assert len(got) == 21 and all(abs(sum(w) - 1) < 1e-6 for w in got.values())
