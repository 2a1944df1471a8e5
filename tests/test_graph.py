"""Graph loops against direct Python versions on the referral tables."""

import heapq
from collections import defaultdict, deque

from storelens.operators import graph as G
from storelens.sources.tables import read_table


def edges_of(spark, root):
    return {(r.src_member, r.dst_member) for r in read_table(spark, root, "referrals").collect()
            if r.dst_member is not None}


def test_pagerank_fixed(spark, odd):
    edges = edges_of(spark, odd)
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(10):
        got = defaultdict(float)
        for s, r in ranks.items():
            for d in out.get(s, []):
                got[d] += r / len(out[s])
        ranks = {v: 0.15 + 0.85 * g for v, g in got.items()}
    spark_ranks = {r.member_sk: r.rank for r in G.referral_pagerank_fixed(spark, odd).collect()}
    assert set(spark_ranks) == set(ranks)
    assert all(abs(spark_ranks[v] - ranks[v]) < 1e-9 for v in ranks)


def test_pagerank_converged_is_a_fixed_point(spark, odd):
    edges = {(s, d) for s, d in edges_of(spark, odd) if s != d}
    out = defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    ranks = {r.member_sk: r.rank for r in G.referral_pagerank_converged(spark, odd).collect()}
    for v in ranks:
        want = 0.15 + 0.85 * sum(ranks[s] / out[s] for s, d in edges if d == v)
        assert abs(ranks[v] - want) <= 1e-3 * want


def test_components_reach_and_paths(spark, odd):
    edges = edges_of(spark, odd)
    members = {r.member_sk for r in read_table(spark, odd, "members").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for v in members | {x for e in edges for x in e}:
        find(v)
    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.member_sk: (r.component, r.size) for r in G.referral_components(spark, odd).collect()}
    assert got == want

    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    hops, queue = {}, deque([(d, 1) for d in out[1]])
    while queue:
        v, h = queue.popleft()
        if v in hops:
            continue
        hops[v] = h
        queue.extend((w, h + 1) for w in out[v] if w not in hops)
    got = {r.member_sk: r.hops for r in G.referral_reach(spark, odd).collect()}
    assert got == hops

    weights = {}
    for r in read_table(spark, odd, "referrals").collect():
        if r.dst_member is not None and r.strength is not None:
            k = (r.src_member, r.dst_member)
            weights[k] = min(weights.get(k, r.strength), r.strength)
    adj = defaultdict(list)
    for (s, d), w in weights.items():
        adj[s].append((d, w))
    dist, heap = {1: 0.0}, [(0.0, 1)]
    while heap:
        d0, v = heapq.heappop(heap)
        if d0 > dist[v]:
            continue
        for w, c in adj[v]:
            if d0 + c < dist.get(w, float("inf")):
                dist[w] = d0 + c
                heapq.heappush(heap, (d0 + c, w))
    got = {r.member_sk: r.distance for r in G.referral_shortest_paths(spark, odd).collect()}
    vertices = {x for e in weights for x in e} | {1}
    assert set(got) == vertices
    assert all((got[v] is None) == (v not in dist) for v in vertices)
    assert all(abs(got[v] - dist[v]) < 1e-9 for v in dist)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_triangles_are_closed_by_an_equality_join(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (3, 1), (3, 4), (4, 4)], "src bigint, dst bigint")
    counts = G.triangle_counts(edges)
    assert "NestedLoop" not in plan_of(counts)
    assert {tuple(r) for r in counts.collect()} == {(1, 2, 1), (2, 2, 1), (3, 3, 1), (4, 1, 0)}


def test_ranks_are_not_broadcast(spark):
    weighted = G._with_out_degree(spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "src bigint, dst bigint"))
    received = G._received(weighted, spark.createDataFrame([(1, 1.0), (2, 1.0)], "v bigint, rank double"))
    assert {tuple(r) for r in received.collect()} == {(2, 1.0), (1, 0.5), (3, 0.5)}
    assert "Broadcast" not in plan_of(received).split("InMemoryRelation")[0]


def test_long_chains_keep_few_parts(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 16)], "src bigint, dst bigint")
    reached = G.reachable(spark, chain, 1)
    assert {tuple(r) for r in reached.collect()} == {(i + 1, i) for i in range(1, 16)}
    assert reached.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
