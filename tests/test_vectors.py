"""Nearest vectors and strongest directions, against full comparisons and a direct decomposition."""

import numpy as np
import pytest

from storelens.operators import vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    # Vectors made up for the test: clusters, a large group of copies, and unusable ones.
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(c, 1, (150, 8)) for c in range(0, 30, 6)]).astype(np.float32)
    points[100:140] = points[100]
    bad = [None, [1.0] * 7, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    return [(i, p.tolist(), 0) for i, p in enumerate(points)] + [(-i - 1, b, 0) for i, b in enumerate(bad)]


def test_neighbours(spark, rows):
    got = vectors.nearest_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    x = np.array([r[1] for r in rows if r[0] >= 0])
    near = {i: [] for i in range(len(x))}
    for r in sorted(got, key=lambda r: (r.vec_id, r["rank"])):
        near[r.vec_id].append((r.distance, r.neighbor_id))
    found = 0
    for i, own in near.items():
        far = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        tenth = np.sort(np.delete(far, i))[9]
        assert len(own) == 10 == len({j for _, j in own} - {i}) and own == sorted(own)
        assert all(d == pytest.approx(far[j], abs=1e-6) for d, j in own)
        found += sum(d <= tenth + 1e-6 for d, _ in own)
    assert found >= 0.9 * len(got)
    assert near[100] == [(0.0, j) for j in range(101, 111)] and near[139] == [(0.0, j) for j in range(100, 110)]


def test_few_vectors_and_none(spark, rows):
    few = spark.createDataFrame([(1, [0.0, 0.0], 0), (2, [3.0, 4.0], 0), (3, None, 0)], SCHEMA)
    assert {tuple(r) for r in vectors.nearest_vectors(few).collect()} == {(1, 2, 1, 5.0), (2, 1, 1, 5.0)}
    assert vectors.nearest_vectors(few.limit(0)).count() == 0
    assert vectors.compress_vectors(few.limit(0))[0].count() == 0


@pytest.mark.parametrize("parts, k", [(3, 5), (40, 5), (2, 16)])
def test_compression(spark, rows, parts, k):
    x = np.array([r[1] for r in rows if r[0] >= 0], dtype=float)
    short, values = vectors.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(parts), k)
    got = short.collect()
    along = np.array([r.coordinates for r in got])
    true = np.linalg.svd(x, compute_uv=False)
    assert np.allclose(values, true)
    assert np.allclose(along.T @ along, np.diag(true[:k] ** 2), atol=1e-6 * true[0] ** 2)
    lengths = {r.vec_id: sum(c * c for c in r.coordinates) + r.residual ** 2 for r in got}
    assert np.allclose([lengths[i] for i in range(len(x))], (x * x).sum(axis=1))


def test_regions_find_what_comparing_all_finds(spark, monkeypatch):
    # 900 vectors made up for the test, in 15 regions or more.
    monkeypatch.setattr(vectors, "REGION", 60)
    rows = np.random.default_rng(5).normal(size=(900, 4))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id bigint, v array<double>")
    found = {r["id"]: [x["neighbor"] for x in r["near"]] for r in vectors.search_cells(points, 5).collect()}
    far = np.sqrt(((rows[:, None] - rows[None]) ** 2).sum(axis=2))
    np.fill_diagonal(far, np.inf)
    true = np.argsort(far, axis=1)[:, :5]
    assert len(found) == 900 and all(len(set(near)) == 5 for near in found.values())
    assert sum(len(set(found[i]) & set(true[i].tolist())) for i in found) >= 0.9 * 4500
