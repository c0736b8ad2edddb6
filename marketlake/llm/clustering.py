"""Exact k-means over whole-number vectors, by dictionaries of distinct subvectors.

Vectors are cut into blocks of a few dimensions. A chunk of vectors is stored as one
dictionary per block, which holds the block's distinct subvectors, and one code per vector
and block; nothing is rounded off. In every round each dictionary entry's squared distance
to each centroid is computed once, and a vector's distance is the sum of its codes' parts.

Only centroids and their sums reach Spark's driver: as many numbers as centroids have
components, however many vectors there are. All arithmetic is on whole numbers, so results
don't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import materialize

CHUNK_ROWS = 1 << 16
# Squared distances of larger components might not fit 64 bits.
LARGEST = 1 << 27

CHUNK = "vec_ids array<long>, codes array<binary>, subvectors array<binary>"


def whole_vectors(vectors: DataFrame, dims: int = 64, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null, of another length, or with null or non-finite components go.
    """
    components = F.col("embedding").cast("array<double>")
    finite = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(components) == dims) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
    )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _encode(batches: Iterator[pa.RecordBatch], dims: int, width: int) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        values = np.concatenate([x.flatten().to_numpy() for x in chunk.column(1).chunks]).reshape(-1, dims)
        if np.abs(values).max() > LARGEST:
            raise ValueError(f"a scaled component lies beyond {LARGEST}")
        codes, subvectors = [], []
        for first in range(0, dims, width):
            block = values[:, first : first + width]
            distinct, code = np.unique(block, axis=0, return_inverse=True)
            codes.append(code.astype("<i4").tobytes())
            subvectors.append(distinct.astype("<i8").tobytes())
        ids = chunk.column(0).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([codes], pa.list_(pa.binary())),
                pa.array([subvectors], pa.list_(pa.binary())),
            ],
            ["vec_ids", "codes", "subvectors"],
        )


def _blocks(batch: pa.RecordBatch, row: int, dims: int, width: int) -> Iterator[tuple]:
    """For every block its first dimension, the code of each vector and the dictionary."""
    stored = zip(batch.column("codes")[row].as_py(), batch.column("subvectors")[row].as_py(), strict=True)
    for first, (codes, subvectors) in zip(range(0, dims, width), stored, strict=True):
        size = min(width, dims - first)
        yield first, np.frombuffer(codes, "<i4"), np.frombuffer(subvectors, "<i8").reshape(-1, size)


def _nearest(blocks: list[tuple], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of several, and its squared distance."""
    distances = np.zeros((len(blocks[0][1]), len(centroids)), dtype=np.int64)
    for first, codes, subvectors in blocks:
        part = np.zeros((len(subvectors), len(centroids)), dtype=np.int64)
        for i in range(subvectors.shape[1]):
            part += (subvectors[:, i, None] - centroids[None, :, first + i]) ** 2
        distances += part[codes]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(nearest)), nearest]


def _sums(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    """One row per cluster and dimension of a chunk: its vectors and their summed components."""
    dims = centroids.shape[1]
    for batch in batches:
        for row in range(batch.num_rows):
            blocks = list(_blocks(batch, row, dims, width))
            nearest, _ = _nearest(blocks, centroids)
            order = np.argsort(nearest, kind="stable")
            clusters, starts, n = np.unique(nearest[order], return_index=True, return_counts=True)
            sums = [np.add.reduceat(values[codes[order]], starts, axis=0) for _, codes, values in blocks]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(clusters, dims).astype(np.int32)),
                    pa.array(np.tile(np.arange(dims, dtype=np.int32), len(clusters))),
                    pa.array(np.repeat(n, dims)),
                    pa.array(np.concatenate(sums, axis=1).ravel()),
                ],
                ["cluster", "dim", "n", "total"],
            )


def _assign(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            nearest, distance = _nearest(list(_blocks(batch, row, centroids.shape[1], width)), centroids)
            ids = batch.column("vec_ids").slice(row, 1).flatten()
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(nearest.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` vectors whose ids have the smallest SHA-256 behind ``seed``, in that order."""
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    return [row.vector for row in vectors.orderBy(drawn, "vector").select("vector").limit(k).collect()]


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64, width: int = 2
) -> DataFrame:
    """Cluster ``embedding`` of ``vectors`` by ``rounds`` of k-means with whole-number centroids.

    A round assigns every vector to its nearest centroid (of several, the one with the smallest
    number) and moves each centroid to the mean of its vectors, rounded down; a centroid
    without vectors stays. ``width`` is the number of dimensions in a block.

    Returns per kept vector ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and ``centroid``. See
    :func:`whole_vectors` for what is kept. Repeated rows count as often as they occur, a null
    ``vec_id`` stays null, fewer than ``k`` vectors give as many clusters, and none give no rows.
    A component beyond 2**27 after scaling is an error.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dims)
    centroids = np.array(first_centroids(whole, k, seed), dtype=np.int64).reshape(-1, dims)
    chunks = materialize(whole.mapInArrow(partial(_encode, dims=dims, width=width), CHUNK), "subvectors")
    for _ in range(rounds):
        sums = chunks.mapInArrow(
            partial(_sums, centroids=centroids, width=width), "cluster int, dim int, n long, total long"
        )
        centroids = centroids.copy()
        for row in sums.groupBy("cluster", "dim").agg(F.sum("n"), F.sum("total")).collect():
            cluster, dim, n, total = row
            centroids[cluster, dim] = total // n
    assigned = materialize(
        chunks.mapInArrow(
            partial(_assign, centroids=centroids, width=width), "vec_id long, cluster int, distance long"
        ),
        "clusters",
    )
    numbered = list(enumerate(centroids.tolist()))
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = inertia.join(
        F.broadcast(spark.createDataFrame(numbered, "cluster int, centroid array<long>")), "cluster"
    ).withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # k rows
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
