"""Nearest neighbours and strongest directions of embedding vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.session import fresh_dir, stored
from storelens.sources.tables import read_table

NEIGHBOURS = 10
#: Vectors whose true neighbours are found in full, to tell how many cells each search has to visit.
PROBED = 200
#: Share of the true neighbours of those vectors that must lie in the visited cells.
RECALL = 0.94
DIRECTIONS = 16
#: Vectors that a region of neighbouring cells holds, about.
REGION = 20_000
#: Vectors compared with a region at once.
BLOCK = 256


def valid_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, v``: vectors of the most common length without null, NaN or infinite elements."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    lengths = embeddings.where("embedding is not null").groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    return embeddings.where((F.size("embedding") == (common["length"] if common else 0)) & fine).select("vec_id", v.alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Arrow lists of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` and ``b``."""
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


def _nearest(queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, n: int) -> pa.Table:
    """``id, neighbor, distance``: the n nearest rows with another id for each query."""
    found = []
    for start in range(0, len(queries), BLOCK):
        part, own = queries[start:start + BLOCK], ids[start:start + BLOCK]
        far = _distances(part, rows)
        far[own[:, None] == row_ids] = np.inf
        best = np.argpartition(far, min(n, len(rows)) - 1, axis=1)[:, :n]
        at = np.repeat(np.arange(len(part)), best.shape[1])
        best = best.ravel()
        real = np.isfinite(far[at, best])
        at, best = at[real], best[real]
        found.append((own[at], row_ids[best], np.sqrt(((part[at] - rows[best]) ** 2).sum(axis=1))))
    return pa.table(dict(zip(["id", "neighbor", "distance"], map(np.concatenate, zip(*found)))))


def _leading(found: DataFrame, n: int) -> DataFrame:
    """``id, near``: the n nearest of all neighbours found for an id in different places."""
    return found.groupBy("id").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbor"))), 1, n).alias("near"))


def search_cells(points: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """``id, near``: about the n nearest other ``points(id, v)``, all different, for each of them.

    Space is cut into cells around randomly drawn points, as many as the
    square root of their number. A point is compared with those of the cells
    nearest to it. How many cells that takes is measured: a fixed number of
    points is compared with all others, and the cells of their true neighbours
    are looked up. Cells that lie side by side form regions of about REGION
    points; a point is sent once to each region with a cell that it visits, and
    meets the whole region there.
    """
    size = points.count()
    if not size:
        return points.select("id", F.array().cast("array<struct<distance: double, neighbor: bigint>>").alias("near"))
    drawn = [np.array(r["v"]) for r in points.orderBy(F.xxhash64("id", F.lit(1))).limit(math.isqrt(size) + 1).collect()]
    centres = np.array(drawn)

    def with_cells(count: int):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    order = np.argsort(_distances(_matrix(batch["v"]), centres), axis=1, kind="stable")[:, :count]
                    cells = pa.ListArray.from_arrays(pa.array(np.arange(len(order) + 1) * order.shape[1], pa.int32()), pa.array(order.ravel()))
                    yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], cells], ["id", "v", "cells"])

        return points.mapInArrow(assign, "id bigint, v array<double>, cells array<bigint>")

    homes = stored(with_cells(1).select("id", "v", F.col("cells")[0].alias("cell")), "vector-cells")
    probes = homes.orderBy(F.xxhash64("id", F.lit(2))).limit(PROBED).toArrow()
    asked, asked_ids = _matrix(probes["v"]), probes["id"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _nearest(asked, asked_ids, _matrix(batch["v"]), batch["id"].to_numpy(), n).to_batches()

    result = "id bigint, neighbor bigint, distance double"
    true = _leading(homes.select("id", "v").mapInArrow(compare, result), n).select("id", F.explode("near.neighbor").alias("neighbor"))
    true = true.join(homes.select(F.col("id").alias("neighbor"), "cell"), "neighbor").select("id", "cell").toArrow()
    place = np.argsort(np.argsort(_distances(asked, centres), axis=1, kind="stable"), axis=1)
    row = {i: k for k, i in enumerate(asked_ids.tolist())}
    needed = [place[row[i], c] for i, c in zip(true["id"].to_pylist(), true["cell"].to_pylist())]
    visits = int(np.quantile(needed, RECALL, method="higher")) + 1 if needed else 1

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not len(queries) or not len(members):
            return pa.table({"id": pa.array([], pa.int64()), "neighbor": pa.array([], pa.int64()), "distance": pa.array([], pa.float64())})
        return _nearest(_matrix(queries["v"]), queries["id"].to_numpy(), _matrix(members["v"]), members["id"].to_numpy(), n)

    regions = -(-size // REGION)
    middle = centres - centres.mean(axis=0)
    order = np.argsort(middle @ np.linalg.svd(middle, full_matrices=False)[2][0], kind="stable")
    region = np.empty(len(centres), dtype=np.int64)
    region[order] = np.arange(len(centres)) * regions // len(centres)

    def with_regions(count: int) -> DataFrame:
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    cells = np.argsort(_distances(_matrix(batch["v"]), centres), axis=1, kind="stable")[:, :count]
                    visited = np.zeros((len(cells), regions), dtype=bool)
                    visited[np.arange(len(cells))[:, None], region[cells]] = True
                    row, found = np.nonzero(visited)
                    yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row)), batch["v"].take(pa.array(row)), pa.array(found)], ["id", "v", "region"])

        return points.mapInArrow(assign, "id bigint, v array<double>, region bigint")

    # Queries are dealt to shares, so that neither side of a comparison grows with the input.
    shares = max(regions, -(-int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")) // regions))
    queries = with_regions(visits).withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)))
    members = with_regions(1).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    return _leading(queries.groupBy("region", "share").cogroup(members.groupBy("region", "share")).applyInArrow(search, result), n)


def nearest_vectors(embeddings: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """``vec_id, neighbor_id, rank, distance``: about the n nearest other vectors of each one.

    Equal vectors are searched once. Each id then gets its own copies and the
    copies of the vectors found, so large groups of copies cost no comparisons.
    """
    vectors = valid_vectors(embeddings)
    kinds = stored(vectors.groupBy("v").agg(F.min("vec_id").alias("id")), "distinct-vectors")
    ids = stored(vectors.join(kinds, "v").select("vec_id", "id"), "vector-ids")
    # No vector needs more than n + 1 copies of another, its own place included.
    nth = F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))
    copies = ids.withColumn("nth", nth).where(F.col("nth") <= n + 1).select(F.col("id").alias("neighbor"), F.col("vec_id").alias("copy"))
    near = search_cells(kinds, n).select("id", F.explode("near").alias("r")).select("id", "r.neighbor", "r.distance")
    near = near.unionByName(kinds.select("id", F.col("id").alias("neighbor"), F.lit(0.0).alias("distance")))
    near = _leading(near.join(copies, "neighbor").select("id", F.col("copy").alias("neighbor"), "distance"), n + 1)
    own = F.slice(F.filter("near", lambda r: r["neighbor"] != F.col("vec_id")), 1, n)
    return ids.join(near, "id").select("vec_id", F.posexplode(own).alias("pos", "r")).select(
        "vec_id", F.col("r.neighbor").alias("neighbor_id"), (F.col("pos") + 1).alias("rank"), "r.distance")


def embedding_neighbors(spark: SparkSession, root: str) -> DataFrame:
    return nearest_vectors(read_table(spark, root, "embeddings"))


# ---------------------------------------------------------------- strongest directions

def triangular_factor(vectors: DataFrame, fan_in: int = 16) -> np.ndarray:
    """R of the QR decomposition of all ``vectors(v)``, as rows of a matrix; it has their singular values.

    Tasks reduce their rows to a triangle, and triangles are stacked and
    reduced again, ``fan_in`` at a time, until the last few fit one step.
    """

    def factor(rows: list[np.ndarray]) -> np.ndarray:
        return np.linalg.qr(np.concatenate(rows), mode="r")

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = None
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch["v"])
                triangle = factor([rows] if triangle is None else [triangle, rows])
        if triangle is not None:
            yield pa.RecordBatch.from_arrays([pa.array(list(triangle), pa.list_(pa.float64()))], ["v"])

    parts = vectors.select("v").mapInArrow(reduce_rows, "v array<double>")
    parts = stored(parts.withColumn("task", F.spark_partition_id()), "triangles")
    tasks = parts.agg(F.max("task")).first()[0]
    while tasks is not None and tasks >= fan_in:
        groups = tasks // fan_in + 1
        parts = parts.select("v", F.floor(F.col("task") / fan_in).cast("int").alias("task")).repartitionById(groups, "task")
        parts = stored(parts.select("v").mapInArrow(reduce_rows, "v array<double>").withColumn("task", F.spark_partition_id()), "triangles")
        tasks = groups - 1
    rows = [np.array(r["v"]) for r in parts.select("v").collect()]  # at most fan_in triangles
    return factor([np.array(rows)]) if rows else np.zeros((0, 0))


def compress_vectors(embeddings: DataFrame, k: int = DIRECTIONS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, coordinates, residual`` along the k leading right singular vectors, and all singular values."""
    vectors = valid_vectors(embeddings)
    _, values, directions = np.linalg.svd(triangular_factor(vectors), full_matrices=False)
    if len(directions) and len(directions) < min(k, directions.shape[1]):  # fewer vectors than directions: any others at right angles do
        directions = np.linalg.svd(directions, full_matrices=True)[2]
    leading = directions[:k]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch["v"])
                along = rows @ leading.T
                lost = np.sqrt(((rows - along @ leading) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(list(along), pa.list_(pa.float64())), pa.array(lost)],
                                                 ["vec_id", "coordinates", "residual"])

    return vectors.mapInArrow(project, "vec_id bigint, coordinates array<double>, residual double"), values


def embedding_compression(spark: SparkSession, root: str) -> DataFrame:
    """Shortened vectors; all singular values are written beside them, in ``singular_values``."""
    base = fresh_dir(spark, "embedding_compression")
    short, values = compress_vectors(read_table(spark, root, "embeddings"))
    short.write.parquet(f"{base}/vectors")
    spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(values)], "place int, value double").write.parquet(f"{base}/singular_values")
    return spark.read.schema(short.schema).parquet(f"{base}/vectors")
