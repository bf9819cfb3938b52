"""Exact k-means over large tables of vectors.

Centroids of every round are kept. A vector remembers when it was last
compared with all of them, and how far its second nearest was then. That
bound is loosened by how far the centroids have moved since in a straight
line, which is less than the sum of their moves. Only where the bound can't
prove the old cluster right are all distances computed again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import remove_folder
from ordermart.session import work_dir

LARGEST = 1 << 27  # squared distances of such components fit 64 bits
STATE = "point array<int>, cluster int, distance long, second double, seen int, members long, total array<long>"


def whole_numbers(vector: F.Column, scale: int) -> F.Column:
    """Components as whole numbers, floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points (rows) to all centroids (columns)."""
    largest = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53:  # then floating point is exact too, and much faster
        points, centroids = points.astype(np.float64), centroids.astype(np.float64)
    return ((points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1)).astype(np.int64)


def surely_nearest(cluster: np.ndarray, distance: np.ndarray, second: np.ndarray, seen: np.ndarray,
                   history: list[np.ndarray]) -> np.ndarray:
    """Which points are still nearest to their centroid, by their exact
    ``distance`` (squared) to it and the distance to the ``second`` nearest
    when they were last ``seen``, an index into ``history``."""
    moved = np.stack([np.sqrt(((history[-1] - before).astype(np.float64) ** 2).sum(1)) for before in history])
    others = np.where(np.arange(moved.shape[1]) == cluster[:, None], 0, moved[seen]).max(1)
    return np.sqrt(distance) * (1 + 1e-9) + 1e-6 < second - others


def assign(points: np.ndarray, cluster: np.ndarray, second: np.ndarray, seen: np.ndarray,
           history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each point (the smaller number in a tie), squared
    distance to it, and the bound for later rounds. ``seen`` is -1 for new points."""
    now = history[-1]
    distance = ((points - now[cluster]) ** 2).sum(1)
    again = np.flatnonzero((seen < 0) | ~surely_nearest(cluster, distance, second, seen, history))
    squares = squared_distances(points[again], now)
    nearest = squares.argmin(1)
    cluster[again], distance[again], seen[again] = nearest, squares[np.arange(len(again)), nearest], len(history) - 1
    squares[np.arange(len(again)), nearest] = np.iinfo(np.int64).max
    second[again] = np.sqrt(squares.min(1)) if len(now) > 1 else np.inf
    return cluster, distance, second, seen


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).copy()


def _lists(numbers: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]), pa.array(numbers.ravel()))


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
                    clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """Cluster all vectors of ``size`` finite components by k-means.

    Components become whole numbers, floor(``scale`` * x), so that sums and
    distances are exact and runs agree. The first centroids are the vectors
    with the smallest SHA-256 of seed and id. Each round assigns all vectors and moves
    every centroid to the mean of its vectors, rounded down; one without
    vectors stays. After the last round vectors are assigned once more.

    Returns one row per vector: ``vec_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (its sum over the cluster and
    over all, null beyond 64 bits) and ``centroid``.

    Vectors that are null, of another size, or hold null, NaN or infinity are
    left out. Numbers beyond 2**27 count as 2**27. With fewer vectors than
    ``clusters`` each is a first centroid; an empty table gives no row.
    Repeated rows count as often as they come. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    points = (vectors.where((F.size(vector_col) == size) & finite)
                     .select(F.col(id_col).alias("vec_id"), whole_numbers(F.col(vector_col), scale).alias("point")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [row.point for row in points.orderBy(order, "point").limit(clusters).select("point").collect()]
    history = [np.array(first, np.int64).reshape(-1, size)]
    k, id_type = len(first), points.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, totals = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        kind = None
        for batch in batches:
            kind, rows = batch.schema.field("vec_id").type, len(batch)
            if rows:
                numbers = batch.column("point").flatten().to_numpy().reshape(rows, size).astype(np.int64)
                cluster, distance, second, seen = assign(numbers, *[_column(batch, name) for name in ("cluster", "second", "seen")], history)
                np.add.at(members, cluster, 1)
                by_cluster = np.argsort(cluster, kind="stable")
                found, starts = np.unique(cluster[by_cluster], return_index=True)
                totals[found] += np.add.reduceat(numbers[by_cluster], starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("point"), *map(pa.array, (cluster, distance, second, seen)),
                     pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.list_(pa.int64()))], names=names)
        if members.any():  # the task's share of all sums comes as rows of its own
            blank = lambda type: pa.nulls(k, type)
            yield pa.RecordBatch.from_arrays(
                [blank(kind), blank(pa.list_(pa.int32())), pa.array(np.arange(k, dtype=np.int32)), blank(pa.int64()),
                 blank(pa.float64()), blank(pa.int32()), pa.array(members), _lists(totals)], names=names)

    folder = work_dir(spark, "corpus", f"clusters-{uuid.uuid4().hex}")
    schema = f"vec_id {id_type}, {STATE}"
    names = ["vec_id", "point", "cluster", "distance", "second", "seen", "members", "total"]
    state = points.select("vec_id", "point", F.lit(0).alias("cluster"), F.lit(0.0).alias("second"), F.lit(-1).alias("seen"))
    for turn in range(rounds + 1):
        path = f"{folder}/{turn}"
        state.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)
        if turn:
            remove_folder(spark, f"{folder}/{turn - 1}")
        table = spark.read.schema(schema).parquet(path)
        state = table.where("members is null").select("vec_id", "point", "cluster", "second", "seen")
        sums = table.where("members is not null")
        if turn < rounds:  # clusters x size numbers, whatever the table
            moved, found = history[-1].copy(), sums.select("cluster", "members", F.posexplode("total"))
            for row in found.groupBy("cluster", "pos").agg(F.sum("members").alias("members"), F.sum("col").alias("total")).collect():
                if row.members:
                    moved[row.cluster, row.pos] = row.total // row.members
            history.append(moved)

    placed = table.where("members is null").select("vec_id", "cluster", "distance")
    inertia = {row.cluster: row.inertia for row in placed.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    everything = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    summary = spark.createDataFrame([(j, inertia.get(j), everything, centroid.tolist()) for j, centroid in enumerate(history[-1])],
                                    "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (placed.join(F.broadcast(summary), "cluster")
                  .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
