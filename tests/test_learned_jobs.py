"""Models, patterns and running totals against plain counts, or on data whose answer is known."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from storelens.operators import aggregates, graph, models, statistics
from storelens.sources.messages import decode_messages
from storelens.sources.tables import read_table
from storelens.streaming import messages
from tests.oracle import assert_same_bag, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_running_store_totals_equal_the_batch_totals(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    totals = decode_messages(read_table(spark, root, "report_messages")).groupBy("Store").agg(
        F.count("*"), F.sum(F.col("quantity").cast("long")), F.sum("Revenue"))
    assert_same_bag(spark_rows(messages.store_message_totals(spark, root)), spark_rows(totals))


def test_category_rating_statistic_by_hand(spark, sf001):
    items = {(r.iitemsk, r.icategory) for r in read_table(spark, sf001, "item").collect() if r.icategory is not None}
    categories = defaultdict(list)
    for key, category in items:
        categories[key].append(category)
    table = Counter((c, r.rating) for r in read_table(spark, sf001, "reviews").collect()
                    if r.rating is not None for c in categories[r.item_sk])
    rows, columns, n = Counter(), Counter(), table.total()
    for (c, rating), count in table.items():
        rows[c] += count
        columns[rating] += count
    statistic = sum((table[c, r] - rows[c] * columns[r] / n) ** 2 / (rows[c] * columns[r] / n) for c in rows for r in columns)
    got = statistics.category_rating_chisq(spark, sf001).first()
    assert got.statistic == pytest.approx(statistic)
    assert got.dof == (len(rows) - 1) * (len(columns) - 1)
    assert 0 <= got.p_value <= 1


def test_sequences_and_their_patterns_by_counting(spark):
    # Customer 1 buys 10 and 11 together, then 12; day and ticket decide the order, not the row.
    sales = [(1, 2, 7, 12), (1, 1, 9, 11), (1, 1, 9, 10), (1, 1, 9, 10), (2, 5, 1, 10), (2, 5, 2, 12), (3, 1, 4, 12), (3, 2, 5, 10),
             (None, 1, 1, 10), (4, None, 6, 10), (4, 1, 8, None)]
    df = spark.createDataFrame(sales, "sscustomersk long, sssolddatesk long, ssticketnumber long, ssitemsk long")
    sequences = {r.sscustomersk: r.sequence for r in models.purchase_sequences(df).collect()}
    assert sequences == {1: [[10, 11], [12]], 2: [[10], [12]], 3: [[12], [10]]}
    found = {tuple(map(tuple, r.pattern)): r.freq for r in models.sequence_patterns(models.purchase_sequences(df), 0.6).collect()}
    assert found == {((10,),): 3, ((12,),): 3, ((10,), (12,)): 2}


def test_term_scores_by_hand(spark):
    docs = [(1, ["good", "good", "shop"]), (1, ["good"]), (0, ["bad", "shop"]), (0, ["bad", "good"]), (1, ["fine"]), (0, [])]
    got = models.term_association(spark.createDataFrame(docs, "label int, tokens array<string>")).orderBy("position").collect()
    expected = {}
    for term in {t for _, tokens in docs for t in tokens}:
        a, b = (sum(term in tokens for label, tokens in docs if label == x) for x in (1, 0))
        c, d = 3 - a, 3 - b
        expected[term] = 6 * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    assert [r.term for r in got] == sorted(expected, key=lambda t: (-expected[t], t))
    assert all(r.statistic == pytest.approx(expected[r.term]) for r in got)


def test_power_clusters_part_two_circles(spark):
    # A small and a large circle of strong referrals, with one weak referral between them.
    strong = [(base + i, base + j, 5.0) for base, n in ((0, 4), (100, 12)) for i, j in combinations(range(n), 2)]
    rows = strong + [(3, 100, 0.1), (3, 3, 5.0), (2, None, 5.0), (2, 101, None)]
    df = spark.createDataFrame(rows, "src_member long, dst_member long, strength double")
    cluster = {r.member_sk: r.cluster for r in graph.power_clusters(df, k=2).collect()}
    assert len(cluster) == 16
    assert len({cluster[i] for i in range(4)}) == 1 and len({cluster[100 + i] for i in range(12)}) == 1
    assert cluster[0] != cluster[100]


def test_trees_find_a_step_in_the_profit(spark):
    rows = [(i, 10.0 * (i % 7 > 3), i % 7, 1.0 * (i % 3), 1.0, 1.0, 1.0, 1.0) for i in range(400)]
    columns = ["ssticketnumber long", "ssnetprofit double", "ssquantity int"] + [f"{c} double" for c in models.PROFIT_FEATURES[1:]]
    scores = models.profit_tree_models(spark.createDataFrame(rows, ", ".join(columns))).collect()
    r2 = {r.model: r.r2 for r in scores}
    assert set(r2) == {"decision_tree", "random_forest", "gradient_boosted"}
    # The trees of a forest see two columns at a time, and most columns say nothing here.
    assert r2["decision_tree"] > 0.99 and r2["gradient_boosted"] > 0.99 and r2["random_forest"] > 0.5, r2


def test_boosted_trees_learn_from_merged_lines(spark, monkeypatch):
    # No line comes twice, but many lie between the same cuts: the profit has three steps in the quantity.
    rows = [(i, 10.0 * (i % 40 // 10) + i % 3, i % 40, 0.5 + i / 10_000, 1.0, 1.0, 1.0, 1.0) for i in range(4000)]
    columns = ["ssticketnumber long", "ssnetprofit double", "ssquantity int"] + [f"{c} double" for c in models.PROFIT_FEATURES[1:]]
    sales, fit, seen = spark.createDataFrame(rows, ", ".join(columns)), models.GBTRegressor.fit, []

    def noted(self, data):
        seen.append((data.count(), data.agg(F.sum("lines"), F.sum(F.col("lines") * F.col("ssnetprofit"))).first()))
        return fit(self, data)

    monkeypatch.setattr(models.GBTRegressor, "fit", noted)
    scores = {r.model: r for r in models.profit_tree_models(sales).collect()}
    monkeypatch.undo()
    lines = sales.withColumn("ssquantity", F.col("ssquantity").cast("double"))
    lines = models.VectorAssembler(inputCols=models.PROFIT_FEATURES, outputCol="features").transform(lines)
    held_out = F.pmod(F.xxhash64("ssticketnumber"), F.lit(5)) == 0
    train, test = lines.filter(~held_out), lines.filter(held_out)
    (merged, (n, profit)), = seen
    assert merged < train.count() / 2 and n == train.count()
    assert profit == pytest.approx(train.agg(F.sum("ssnetprofit")).first()[0])
    direct = models.GBTRegressor(maxIter=30, maxDepth=5, seed=models.SEED, labelCol="ssnetprofit").fit(train).transform(test)
    rmse = models.RegressionEvaluator(labelCol="ssnetprofit", metricName="rmse").evaluate(direct)
    assert scores["gradient_boosted"].rmse == pytest.approx(rmse, rel=0.02)


def test_values_at_a_cut_lie_below_it(spark):
    values = [(0.0, x, 1.0, 1.0, 1.0, 1.0, 1.0) for x in (1.0, 2.5, 2.6, 7.0, 7.5)]
    rows = spark.createDataFrame(values, ["ssnetprofit", *models.PROFIT_FEATURES])
    got = models.between_cuts(rows, [[2.5, 7.0], [], [], [], [], []]).collect()
    assert [r.ssquantity for r in got] == [0, 0, 1, 1, 2] and len({r[2:] for r in got}) == 1


def test_trees_of_equal_lines_say_their_profit(spark):
    rows = spark.createDataFrame([(i, 5.0, 1, 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(50)],
                                 ["ssticketnumber", "ssnetprofit", *models.PROFIT_FEATURES])
    assert [r.rmse for r in models.profit_tree_models(rows).collect()] == [0, 0, 0]


def test_review_classifier_learns_from_the_words_in_use(spark):
    # Reviews made up for the test; every fifth is held out, one with a word of its own, and some are empty.
    rows = [(i, 5 if i % 2 else 1, f"{'splendid' if i % 2 else 'dreadful'} {'parcel ' * (i % 3)}") for i in range(1, 90)]
    rows += [(90, 5, "splendid surprise"), (91, 5, ""), (92, 1, ""), (93, None, "unrated")]
    reviews = spark.createDataFrame(rows, "review_id long, rating int, body string")
    train, test = (d.collect() for d in models.hashed_reviews(reviews))
    assert {r.tf.size for r in train + test} == {4}  # three words, and what all texts share
    assert {r.review_id for r in test} == set(range(5, 91, 5)) and len(train) == 92 - len(test)
    counts = {r.review_id: sorted(r.tf.values) for r in train + test}
    assert (counts[1], counts[8], counts[90], counts[91]) == ([1, 1, 1], [1, 1, 2], [1, 1], [1])
    found = models.tune_review_classifier(reviews, folds=2).first()
    assert found.reg_param in (0.01, 0.1, 1.0) and found.cv_auc > 0.95 and found.test_auc == 1.0


def test_word_vectors_do_not_depend_on_the_number_of_tasks(spark, sf0001):
    reviews = read_table(spark, sf0001, "reviews")
    got = models.word_synonyms(reviews).collect()
    assert len({r.word for r in got}) == 5
    assert all(r.word != r.synonym and -1 <= r.similarity <= 1 + 1e-6 for r in got)
    assert got == models.word_synonyms(reviews).collect()


def test_profile_tells_large_ids_apart(spark):
    df = spark.createDataFrame([(2 ** 53, 1.5), (2 ** 53 + 1, None), (None, math.pi)], "a long, b double")
    got = {r.column_name: r for r in aggregates.profile(df, ["a", "b"]).collect()}
    assert (got["a"]["count"], got["a"].nulls, got["a"].distinct) == (2, 1, 2)
    assert (got["b"]["count"], got["b"].nulls, got["b"].distinct) == (2, 1, 2)
