"""Components of long chains, and graph loops that take as many rounds as they need."""

from storelens.operators.components import component_labels
from storelens.operators.graph import weak_components


def test_a_long_chain_a_star_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(1, 300)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = spark.createDataFrame([*chain, *star, (2000, 2000), (5, None), (7, 6)], "a long, b long")
    got = {r.node: r.component for r in component_labels(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 301)}, **{1000 + i: 1000 for i in range(50)}, 2000: 2000}


def test_members_without_edges_are_their_own_component(spark):
    vertices = spark.createDataFrame([(1,), (2,), (3,)], "v long")
    edges = spark.createDataFrame([(3, 2)], "src long, dst long")
    got = {tuple(r) for r in weak_components(spark, vertices, edges).collect()}
    assert got == {(1, 1, 1), (2, 2, 2), (3, 2, 2)}
