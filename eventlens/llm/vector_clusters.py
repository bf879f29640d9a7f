"""Clusters of vectors around centroids, in whole numbers, so that any cluster of machines
finds the same ones.

The nearest centroid is found by an equal-average equal-variance search. Centroids are sorted
by the mean of their components; each vector scans outward from its own mean. The squared
distance of two vectors is at least the part that their means and their deviations (the
lengths without the mean) differ by, so most centroids are rejected by two numbers each. What
is left is measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.session import join_path

MOST = 1 << 27  # components are held within this, so that squared distances fit 64 bits
ROWS = 1 << 13  # vectors measured at once


def whole_components(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``dims`` finite components, and these times ``scale``, rounded down."""
    right = pc.equal(pc.fill_null(pc.list_value_length(column), 0), dims).to_numpy(zero_copy_only=False)
    flat = column.filter(pa.array(right)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = flat.reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    kept = np.flatnonzero(right)[finite]
    return kept, np.clip(np.floor(values[finite] * scale), -MOST, MOST).astype(np.int64)


def _mean_and_deviation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = vectors.mean(axis=1)
    return mean, np.sqrt(((vectors - mean[:, None]) ** 2).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest among equals, and the exact
    squared distance to it."""
    dims = vectors.shape[1]
    mean_c, dev_c = _mean_and_deviation(centroids)
    order = np.argsort(mean_c, kind="stable")
    mean_c, dev_c = np.concatenate(([-np.inf], mean_c[order], [np.inf])), np.concatenate(([0], dev_c[order], [0]))
    mean, dev = _mean_and_deviation(vectors)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    which = np.full(len(vectors), len(centroids))
    right = np.searchsorted(mean_c, mean)
    left = right - 1
    at = np.arange(len(vectors))  # vectors whose scan goes on
    for _ in range(len(centroids)):
        below, above = mean[at] - mean_c[left[at]], mean_c[right[at]] - mean[at]
        low = below <= above
        c = np.where(low, left[at], right[at])
        left[at[low]] -= 1
        right[at[~low]] += 1
        apart = dims * np.minimum(below, above) ** 2
        limit = best[at] * (1 + 1e-6) + 1  # room for rounding; the measured distance decides
        near = apart <= limit
        at, c, apart, limit = at[near], c[near], apart[near], limit[near]
        if not len(at):
            break
        close = apart + (dev[at] - dev_c[c]) ** 2 <= limit
        rows, number = at[close], order[c[close] - 1]
        distance = ((vectors[rows] - centroids[number]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < which[rows]))
        best[rows[better]], which[rows[better]] = distance[better], number[better]
    return which, best


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one without
    vectors stays. Only sums by task and centroid are shuffled."""
    count, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(count, np.int64), np.zeros((count, dims), np.int64)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = _matrix(batch.column(0).slice(start, ROWS), dims)
                found = nearest(rows, centroids)[0]
                order = np.argsort(found, kind="stable")
                own, first, n = np.unique(found[order], return_index=True, return_counts=True)
                sizes[own] += n
                sums[own] += np.add.reduceat(rows[order], first, axis=0)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, dims)), pa.array(np.tile(np.arange(dims), len(used))),
             pa.array(np.repeat(sizes[used], dims)), pa.array(sums[used].ravel())], names=["c", "i", "n", "total"])

    parts = vectors.select("v").mapInArrow(add, "c long, i long, n long, total long")
    out = centroids.copy()
    for c, i, n, total in parts.groupBy("c", "i").agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        out[c, i] = int(total) // n
    return out


def clusters(vectors: DataFrame, count: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
             seed: int = 1, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Cluster the vectors of ``dims`` finite components; others are left out.

    Centroids start as the ``count`` vectors whose key has the smallest hash (fewer if there
    are fewer) and move ``rounds`` times. Returns the key, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, which tells equal centroids of different runs. Repeated rows count as
    often as they occur; a row without a key is assigned but is no start.
    """
    spark = vectors.sparkSession

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = whole_components(batch.column(1), dims, scale)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(kept) + 1, dtype=np.int32) * dims), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept)), flat], names=["key", "v"])

    kind = vectors.schema[key].dataType.simpleString()
    kept = stored(vectors.select(key, vector).mapInArrow(whole, f"key {kind}, v array<long>"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    starts = kept.where("key is not null").orderBy(name, "v").limit(count).select("v").collect()
    centroids = np.array([r.v for r in starts], np.int64).reshape(-1, dims)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch) if len(centroids) else 0, ROWS):
                part = batch.slice(start, ROWS)
                found, distance = nearest(_matrix(part.column(1), dims), centroids)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.astype(np.int32)), pa.array(distance)],
                                                 names=["key", "cluster", "distance"])

    found = stored(kept.mapInArrow(assign, f"key {kind}, cluster int, distance long"))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(c, s, sum(sums.values()), names[c]) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("key", key).join(F.broadcast(about), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen clusters of the whole ``embeddings`` table."""
    return clusters(spark.read.parquet(join_path(root, "embeddings.parquet")))
