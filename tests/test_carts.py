"""Abandoned carts, kept state and timers, against a direct pass over the views in order of time."""

import os
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

from storelens.sources.tables import read_table
from storelens.streaming import carts
from storelens.streaming.runner import append_to, read_sink, stream_files

DAY = timedelta(days=1)
VIEW = "view_ts timestamp, url string, member_sk bigint"


def direct(views, start=()):
    """Abandoned carts of ``(view_ts, url, member_sk)`` rows that all arrive in time."""
    visits, open_carts, out = defaultdict(set), {m: (a, b) for m, a, b in start}, set()
    for ts, url, member in views:
        path = url.split("?")[0].lower().removesuffix("/")
        if member is not None and path in ("/cart", "/checkout"):
            visits[member].add((ts, path == "/checkout"))
    newest = max(v[0] for v in views)
    for member in set(visits) | set(open_carts):
        cart = open_carts.get(member)
        for ts, checkout in sorted(visits[member]):
            if cart and ts - cart[1] > DAY:
                out.add((member, *cart))
                cart = None
            cart = None if checkout else ((cart or (ts,))[0], ts)
        if cart:
            out.add((member, *cart))
    return {c for c in out if c[2] <= newest - timedelta(hours=30)}


def test_matches_direct_pass(spark, sf001):
    views = read_table(spark, sf001, "page_views").select("view_ts", "url", "member_sk").collect()
    got = [tuple(r) for r in carts.abandoned_carts(spark, sf001).collect()]
    assert len(got) == len(set(got)) and len(got) > 20
    assert set(got) == direct([tuple(v) for v in views])


def test_runs_in_sessions_with_the_default_state_store(spark, sf001):
    name = "spark.sql.streaming.stateStore.providerClass"
    own, default = spark.conf.get(name), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(name, default)
    try:
        assert carts.abandoned_carts(spark, sf001).count() > 20
        assert spark.conf.get(name) == default
    finally:
        spark.conf.set(name, own)


def test_state_survives_restarts_and_starts_from_open_carts(spark):
    # Views made up for the test, landed in three files with a restart after each.
    t = datetime(2003, 1, 1)

    def at(hours):
        return t + timedelta(hours=hours)

    batches = [
        [(at(1), "/cart", 1), (at(2), "/CART/?x=1", 1), (at(1), "/cart", 2), (at(5), "/cart", 3), (at(5), "/checkout", 3), (at(4), "/cart", None)],
        [(at(30), "/cart", 1), (at(9), "/checkout", 2), (at(12), "/", 2), (at(28), "/cart", 5), (at(28), "/cart", 5)],
        [(at(26), "/checkout/", 5), (at(90), "/", 9)],
    ]
    start = [(7, at(-3), at(-2)), (8, at(-3), at(-1))]
    batches[0].append((at(3), "/checkout", 8))
    base = tempfile.mkdtemp(prefix="storelens-test-")
    schema = spark.createDataFrame([], VIEW).schema
    open_carts = spark.createDataFrame(start, "member_sk bigint, opened_ts timestamp, last_cart_ts timestamp")
    found = []
    for rows in batches:
        spark.createDataFrame(rows, VIEW).coalesce(1).write.mode("append").parquet(os.path.join(base, "views"))
        stream = carts.abandoned(stream_files(spark, os.path.join(base, "views"), schema), open_carts)
        append_to(stream, os.path.join(base, "sink"), os.path.join(base, "checkpoint"))
        found.append({tuple(r) for r in read_sink(spark, os.path.join(base, "sink"), stream.schema).collect()})
    assert found[0] == set() and found[1] == {(7, at(-3), at(-2))}
    assert found[2] == direct([v for b in batches for v in b], start) == {
        (7, at(-3), at(-2)), (1, at(1), at(2)), (1, at(30), at(30)), (5, at(28), at(28))}
