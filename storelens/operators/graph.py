"""Graph jobs over the member referral graph, as DataFrame joins and loops.

Vertices are member keys; edges come from the referral rows. Iterative jobs
(PageRank, components, paths, reach) run a join-and-aggregate step per round
on small per-vertex tables, checkpoint each round's table into the shared
checkpoint folder (so plans stay the same size however many rounds run, and a
lost executor costs one round), and stop on a convergence test computed as a
single scalar. Every loop has a round cap that raises instead of
returning a half-finished answer.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.components import component_labels
from storelens.session import checkpointed, enable_checkpoints
from storelens.sources.tables import read_table


def distinct_edges(referrals: DataFrame) -> DataFrame:
    """Directed edges (src, dst): one per distinct referral pair with a known target."""
    return (referrals.filter(F.col("dst_member").isNotNull())
            .select(F.col("src_member").alias("src"), F.col("dst_member").alias("dst"))
            .distinct())


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return distinct_edges(read_table(spark, root, "referrals"))


class _Rounds:
    """Lineage control for a loop: each round's table is checkpointed eagerly.

    A persisted round would still carry the whole chain of earlier rounds in
    its plan; a checkpoint replaces it with a scan of the written table.
    """

    def __init__(self, spark: SparkSession):
        enable_checkpoints(spark)

    def keep(self, df: DataFrame, round_no: int) -> DataFrame:
        return checkpointed(df)


# ---------------------------------------------------------------- prepare, neighbours

def prepared_graph(referrals: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct non-loop edges between named members, with names and edge stats."""
    stats = (referrals.filter(F.col("dst_member").isNotNull())
             .groupBy(F.col("src_member"), F.col("dst_member"))
             .agg(F.count(F.lit(1)).alias("referrals"), F.min("referred_ts").alias("first_ts"))
             .filter(F.col("src_member") != F.col("dst_member")))
    named = members.filter(F.col("display_name").isNotNull()).select("member_sk", "user_name")
    src = named.select(F.col("member_sk").alias("_s"), F.col("user_name").alias("src_user"))
    dst = named.select(F.col("member_sk").alias("_d"), F.col("user_name").alias("dst_user"))
    return (stats.join(src, F.col("src_member") == F.col("_s"))
            .join(dst, F.col("dst_member") == F.col("_d"))
            .select("src_member", "dst_member", "src_user", "dst_user", "referrals", "first_ts"))


REFERRAL_GRAPH_PREPARE_SQL = """
WITH e AS (
  SELECT src_member, dst_member, count(*) AS referrals, min(referred_ts) AS first_ts
  FROM referrals WHERE dst_member IS NOT NULL GROUP BY src_member, dst_member)
SELECT e.src_member, e.dst_member, s.user_name AS src_user, d.user_name AS dst_user,
       e.referrals, e.first_ts
FROM e JOIN members s ON e.src_member = s.member_sk AND s.display_name IS NOT NULL
JOIN members d ON e.dst_member = d.member_sk AND d.display_name IS NOT NULL
WHERE e.src_member <> e.dst_member
"""


def referral_graph_prepare(spark: SparkSession, root: str) -> DataFrame:
    return prepared_graph(read_table(spark, root, "referrals"), read_table(spark, root, "members"))


OLDER_REFERRERS_SQL = """
WITH e AS (SELECT DISTINCT src_member AS u, dst_member AS v FROM referrals
           WHERE dst_member IS NOT NULL AND src_member <> dst_member)
SELECT e.v AS member_sk, count(*) AS older, avg(mu.birth_year) AS mean_birth_year
FROM e JOIN members mu ON e.u = mu.member_sk JOIN members mv ON e.v = mv.member_sk
WHERE mu.birth_year IS NOT NULL AND mv.birth_year IS NOT NULL AND mu.birth_year < mv.birth_year
GROUP BY e.v
"""


def older_referrer_stats(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: how many distinct referrers are older, and their mean birth year."""
    years = members.filter(F.col("birth_year").isNotNull()).select("member_sk", "birth_year")
    u = years.select(F.col("member_sk").alias("_u"), F.col("birth_year").alias("_uy"))
    v = years.select(F.col("member_sk").alias("_v"), F.col("birth_year").alias("_vy"))
    return (edges.filter(F.col("src") != F.col("dst"))
            .join(u, F.col("src") == F.col("_u")).join(v, F.col("dst") == F.col("_v"))
            .filter(F.col("_uy") < F.col("_vy"))
            .groupBy(F.col("dst").alias("member_sk"))
            .agg(F.count(F.lit(1)).alias("older"), F.avg("_uy").alias("mean_birth_year")))


def older_referrers(spark: SparkSession, root: str) -> DataFrame:
    return older_referrer_stats(_edges(spark, root), read_table(spark, root, "members"))


# ---------------------------------------------------------------- PageRank

def _with_out_degree(edges: DataFrame) -> DataFrame:
    """Edges with the weight each carries (1 / out-degree of its source).

    Partitioned and sorted by source and kept, so each round's merge join with
    the ranks reuses the layout instead of reshuffling the edges.
    """
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    return (edges.join(deg, "src").select("src", "dst", (1.0 / F.col("out")).alias("share"))
            .repartition("src").sortWithinPartitions("src").persist())


def _received(weighted: DataFrame, ranks: DataFrame) -> DataFrame:
    """``dst, got``: the rank that each vertex receives in a round.

    The ranks are merged with the edges where those lie: a broadcast would take
    all ranks through the driver in every round.
    """
    return (weighted.join(ranks.hint("merge"), weighted["src"] == ranks["v"])
            .groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("got")))


def pagerank_fixed_rounds(spark: SparkSession, edges: DataFrame, rounds: int = 10) -> DataFrame:
    """PageRank as the classic example defines it, for a fixed number of rounds.

    Every vertex with an outgoing edge starts at 1.0. Each round a ranked
    vertex sends rank / out-degree along each edge; the new ranks are exactly
    the vertices that received something, 0.15 + 0.85 * received. Rank sent
    to vertices without outgoing edges is lost with them. Self-loops count.
    """
    keeper = _Rounds(spark)
    weighted = _with_out_degree(edges)
    ranks = weighted.select(F.col("src").alias("v")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(1, rounds + 1):
        ranks = keeper.keep(_received(weighted, ranks).select(F.col("dst").alias("v"),
                                                               (0.15 + 0.85 * F.col("got")).alias("rank")), i)
    return ranks.select(F.col("v").alias("member_sk"), "rank")


def referral_pagerank_fixed(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    return pagerank_fixed_rounds(spark, _edges(spark, root), rounds)


def pagerank_until_converged(spark: SparkSession, edges: DataFrame, tol: float = 1e-4) -> DataFrame:
    """PageRank over every endpoint, iterated until no rank moves more than ``tol``.

    Self-loops are removed; a vertex with no incoming edge settles at 0.15;
    rank of vertices without outgoing edges is not redistributed. Each round
    is one pass that carries the old rank next to the new one, so the largest
    change is a single aggregate over the kept round.
    """
    keeper = _Rounds(spark)
    simple = edges.filter(F.col("src") != F.col("dst"))
    weighted = _with_out_degree(simple)
    vertices = (simple.select(F.col("src").alias("v"))
                .union(simple.select(F.col("dst").alias("v"))).distinct())
    ranks = keeper.keep(vertices.withColumn("rank", F.lit(1.0)), 1)
    for i in count(1):
        got = _received(weighted, ranks)
        new = (ranks.join(got.hint("merge"), ranks["v"] == got["dst"], "left")
               .select("v", (0.15 + 0.85 * F.coalesce(F.col("got"), F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("old")))
        new = keeper.keep(new, i + 1)
        change = new.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.select("v", "rank")
        if change is None or change <= tol:
            return ranks.select(F.col("v").alias("member_sk"), "rank")


def referral_pagerank_converged(spark: SparkSession, root: str) -> DataFrame:
    return pagerank_until_converged(spark, _edges(spark, root))


# ---------------------------------------------------------------- components

def weak_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its weakly connected component."""
    labels = component_labels(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = vertices.select("v").distinct().join(labels, F.col("v") == F.col("node"), "left").select(
        F.col("v").alias("member_sk"), F.coalesce("component", "v").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("member_sk", "component", "size")


def referral_components(spark: SparkSession, root: str) -> DataFrame:
    edges = _edges(spark, root)
    vertices = (read_table(spark, root, "members").select(F.col("member_sk").alias("v"))
                .union(edges.select(F.col("src").alias("v")))
                .union(edges.select(F.col("dst").alias("v"))).distinct())
    return weak_components(spark, vertices, edges)


# ---------------------------------------------------------------- triangles

REFERRAL_TRIANGLES_SQL = """
WITH e AS (SELECT DISTINCT least(src_member, dst_member) AS a, greatest(src_member, dst_member) AS b
           FROM referrals WHERE dst_member IS NOT NULL AND src_member <> dst_member),
n AS (SELECT a AS v, b AS w FROM e UNION ALL SELECT b, a FROM e),
t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM e e1 JOIN e e2 ON e1.b = e2.a
      JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b),
c AS (SELECT x AS v FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t),
deg AS (SELECT v, count(*) AS degree FROM n GROUP BY v),
tri AS (SELECT v, count(*) AS triangles FROM c GROUP BY v)
SELECT deg.v AS member_sk, deg.degree, coalesce(tri.triangles, 0) AS triangles
FROM deg LEFT JOIN tri ON deg.v = tri.v
"""


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles and degree of every vertex of the simple undirected graph.

    Each undirected edge is oriented from its lower-degree end to its
    higher-degree end (ties by id). Every vertex then has at most
    sqrt(2m) out-neighbours, so joining out-edges on their common source
    produces at most O(m^1.5) wedges even when a few members are referred by
    everyone; each wedge closes into a triangle when its third edge exists.
    """
    und = (edges.filter(F.col("src") != F.col("dst"))
           .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
           .distinct().persist())
    ends = und.select(F.col("a").alias("v")).union(und.select(F.col("b").alias("v")))
    degree = ends.groupBy("v").agg(F.count(F.lit(1)).alias("degree"))
    da = degree.select(F.col("v").alias("_a"), F.col("degree").alias("_da"))
    db = degree.select(F.col("v").alias("_b"), F.col("degree").alias("_db"))
    ranked = und.join(da, F.col("a") == F.col("_a")).join(db, F.col("b") == F.col("_b"))
    a_first = (F.col("_da") < F.col("_db")) | ((F.col("_da") == F.col("_db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
                             F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi")).persist()
    e1 = oriented.select(F.col("lo").alias("x"), F.col("hi").alias("y"))
    e2 = oriented.select(F.col("lo").alias("x2"), F.col("hi").alias("z"))
    wedges = e1.join(e2, (F.col("x") == F.col("x2")) & (F.col("y") < F.col("z"))).select("x", "y", "z")
    # y < z, as the ends of an undirected edge are ordered: one equality join finds the third edge.
    tri = wedges.join(und.select(F.col("a").alias("y"), F.col("b").alias("z")), ["y", "z"], "left_semi")
    corners = tri.select(F.explode(F.array("x", "y", "z")).alias("v"))
    per_vertex = corners.groupBy("v").agg(F.count(F.lit(1)).alias("triangles"))
    return (degree.join(per_vertex, "v", "left")
            .select(F.col("v").alias("member_sk"), "degree",
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def referral_triangles(spark: SparkSession, root: str) -> DataFrame:
    return triangle_counts(_edges(spark, root))


# ---------------------------------------------------------------- paths, reach

def shortest_distances(spark: SparkSession, weighted: DataFrame, source: int) -> DataFrame:
    """Smallest total edge weight from ``source`` to every vertex (null if unreachable).

    Frontier relaxation over one state table (vertex, distance, improved):
    each round only vertices improved in the previous round relax their
    out-edges, and the round ends with one action testing for improvement.
    It stops when nothing improves, at most one round per edge of the
    longest shortest path; weights must not be negative.
    """
    keeper = _Rounds(spark)
    w = weighted.repartition("src").persist()
    state = spark.createDataFrame([(source, 0.0, True)], "v bigint, d double, changed boolean")
    for i in count(1):
        frontier = state.filter("changed")
        offers = (w.join(frontier, w["src"] == frontier["v"])
                  .groupBy("dst").agg(F.min(F.col("d") + F.col("weight")).alias("offer")))
        new = (state.join(offers, state["v"] == offers["dst"], "full")
               .select(F.coalesce("v", "dst").alias("v"),
                       F.least("d", "offer").alias("d"),
                       (F.col("offer").isNotNull()
                        & (F.col("d").isNull() | (F.col("offer") < F.col("d")))).alias("changed")))
        state = keeper.keep(new, i)
        if state.filter("changed").limit(1).count() == 0:
            break
    vertices = (weighted.select(F.col("src").alias("v")).union(weighted.select(F.col("dst").alias("v")))
                .union(spark.createDataFrame([(source,)], "v bigint")).distinct())
    return (vertices.join(state.select("v", "d"), "v", "left")
            .select(F.col("v").alias("member_sk"), F.col("d").alias("distance")))


def referral_shortest_paths(spark: SparkSession, root: str, source: int = 1) -> DataFrame:
    weighted = (read_table(spark, root, "referrals")
                .filter(F.col("dst_member").isNotNull() & F.col("strength").isNotNull())
                .groupBy(F.col("src_member").alias("src"), F.col("dst_member").alias("dst"))
                .agg(F.min("strength").alias("weight")))
    return shortest_distances(spark, weighted, source)


def reachable(spark: SparkSession, edges: DataFrame, source: int) -> DataFrame:
    """Vertices reachable from ``source`` with their fewest hops (breadth first).

    One state table (vertex, hops) grows by the new frontier each round, and
    stays in as many parts; one action per round tests whether it grew. The
    source itself is listed only when a cycle leads back to it, with the
    length of the shortest such cycle.
    """
    keeper = _Rounds(spark)
    e = edges.repartition("src").persist()
    seen = spark.createDataFrame([], "v bigint, hops int")
    frontier = spark.createDataFrame([(source,)], "v bigint")
    for i in count(1):
        met = e.join(frontier, e["src"] == frontier["v"]).select(F.col("dst").alias("v"), F.lit(i).alias("hops"))
        seen = keeper.keep(seen.union(met).groupBy("v").agg(F.min("hops").alias("hops")), i)
        fresh = seen.filter(F.col("hops") == i)
        if fresh.limit(1).count() == 0:
            return seen.select(F.col("v").alias("member_sk"), "hops")
        frontier = fresh.filter(F.col("v") != F.lit(source)).select("v")


def referral_reach(spark: SparkSession, root: str, source: int = 1) -> DataFrame:
    return reachable(spark, _edges(spark, root), source)


# ---------------------------------------------------------------- power iteration clustering

def power_clusters(referrals: DataFrame, k: int = 4, iterations: int = 20,
                   seed: int = 11) -> DataFrame:
    """Cluster members by power iteration over the strength-weighted referral graph.

    The affinity of a member pair is the strongest referral between them in
    either direction; self-referrals and rows without strength are left out.
    """
    from pyspark.ml.clustering import PowerIterationClustering
    pairs = (referrals.filter(F.col("dst_member").isNotNull() & F.col("strength").isNotNull()
                              & (F.col("src_member") != F.col("dst_member")))
             .groupBy(F.least("src_member", "dst_member").alias("src"),
                      F.greatest("src_member", "dst_member").alias("dst"))
             .agg(F.max("strength").alias("weight")))
    pic = PowerIterationClustering(k=k, maxIter=iterations, weightCol="weight",
                                   srcCol="src", dstCol="dst", initMode="degree")
    return pic.assignClusters(pairs).select(F.col("id").alias("member_sk"), "cluster")


def referral_power_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return power_clusters(read_table(spark, root, "referrals"), k)
