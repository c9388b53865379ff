"""Clustering vectors around centroids, with distances ruled out by Ptolemy's inequality.

For four points, |x-p| |c-q| and |x-q| |c-p| differ by at most |x-c| |p-q|. So once the distances of
all vectors to a few fixed pivots are stored, every pair of pivots bounds the distance of any vector
to any centroid from below. Only centroids whose bound doesn't exceed the best distance found so far
are compared exactly. Vectors are whole numbers, so all distances, sums and centroids are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir

DIMENSIONS, CLUSTERS, ROUNDS, SEED = 64, 40, 5, 2
STEPS = 256                     # whole numbers per unit of a component
PIVOTS = 6
LARGEST = 1 << 27               # components beyond it are set to it, so that distances fit 64 bits
SLACK = 1e-13                   # far above the rounding errors of a bound, relative to its terms
ROWS_AT_ONCE = 2048


def whole_vector(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """The vector in whole steps, rounded down; null if it has another length, a null or no finite value."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    step = lambda x: F.greatest(F.least(F.floor(x.cast("double") * STEPS), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    return F.when((F.size(vector) == dimensions) & F.forall(vector, finite), F.transform(vector, step))


def _matrix(column: pa.Array, width: int, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, width)


def _squares(difference: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", difference, difference)


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of a to every row of b, from exact squares."""
    squares = [_squares(a - row) for row in b]
    return np.sqrt(np.array(squares, np.float64).reshape(len(b), len(a)).T)


class Centroids:
    """The centroids of one round and what Ptolemy's inequality needs to know of them."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids, self.to_pivots = centroids, _lengths(centroids, pivots)
        apart = _lengths(pivots, pivots)
        self.pairs = [(p, q, apart[p, q]) for p, q in combinations(range(len(pivots)), 2) if apart[p, q]]

    def bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """A lower bound of each vector's distance to each centroid; rounding never lifts it too high."""
        bounds = np.zeros((len(to_pivots), len(self.centroids)))
        for p, q, apart in self.pairs:
            a, b = np.outer(to_pivots[:, p], self.to_pivots[:, q]), np.outer(to_pivots[:, q], self.to_pivots[:, p])
            np.maximum(bounds, (np.abs(a - b) - SLACK * (a + b)) / apart, out=bounds)
        return bounds

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (of equals the smallest) and the squared distance."""
        bounds, rows = self.bounds(to_pivots), np.arange(len(vectors))
        guess = bounds.argmin(1)
        best = _squares(vectors - self.centroids[guess])
        in_reach = bounds <= np.sqrt(best.astype(np.float64))[:, None] * (1 + SLACK)
        exact = np.full(bounds.shape, np.iinfo(np.int64).max)
        for number, centroid in enumerate(self.centroids):
            left = np.flatnonzero(in_reach[:, number])
            exact[left, number] = _squares(vectors[left] - centroid)
        exact[rows, guess] = best
        cluster = exact.argmin(1)
        return cluster, exact[rows, cluster]


def _parts(batches: Iterator[pa.RecordBatch], dimensions: int, pivots: int):
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part, _matrix(part["vector"], dimensions, np.int64), _matrix(part["to_pivots"], pivots, np.float64)


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", dimensions: int = DIMENSIONS,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after some rounds of k-means.

    Vectors of another length, with a null or without finite values are left out. The first centroids
    are the vectors with the smallest SHA-256 of ``seed:key``; null keys come last, and rows of one key
    follow one another by their vector. With fewer vectors there are fewer clusters. Each round moves a
    centroid to the mean of its vectors, rounded down; an empty one stays.

    Returns key, cluster, distance (squared), cluster_inertia and inertia (distances summed over the
    cluster and over all; null beyond 64 bits) and centroid_sha256, a digest of the final centroid.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    whole = vectors.select(key, whole_vector(F.col(vector), dimensions).alias("vector")).where("vector is not null")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    seeds = [r.vector for r in whole.orderBy(first.asc_nulls_last(), "vector").limit(clusters).collect()]
    centroids = np.array(seeds, np.int64).reshape(-1, dimensions)
    pivots = centroids[:PIVOTS]

    def measure(batches):
        for batch in batches:
            lengths = _lengths(_matrix(batch["vector"], dimensions, np.int64), pivots)
            column = pa.FixedSizeListArray.from_arrays(lengths.ravel(), max(1, len(pivots))).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch[key], batch["vector"], column], [key, "vector", "to_pivots"])

    kind = whole.schema[key].dataType.simpleString()
    measured = whole.mapInArrow(measure, f"`{key}` {kind}, vector array<int>, to_pivots array<double>").checkpoint()

    def sums(batches, now: Centroids):
        total = np.zeros((len(now.centroids), dimensions + 1), object)        # whole numbers of any size
        for _, rows, to_pivots in _parts(batches, dimensions, len(pivots)):
            cluster, _ = now.nearest(rows, to_pivots)
            for c in np.unique(cluster):
                mine = rows[cluster == c]
                total[c] += [len(mine), *mine.sum(0).tolist()]
        number, place = np.nonzero(total)
        values = pa.array([str(v) for v in total[number, place]], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(place), values], ["cluster", "place", "value"])

    for _ in range(rounds):
        now = Centroids(centroids, pivots)
        added = measured.mapInArrow(lambda batches, now=now: sums(batches, now), "cluster long, place long, value string")
        found = np.zeros((len(centroids), dimensions + 1), object)
        for r in added.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
            found[r.cluster, r.place] = int(r.value)
        centroids = np.array([[v // n for v in row] if n else old.tolist() for old, (n, *row) in zip(centroids, found)],
                             np.int64).reshape(-1, dimensions)

    now = Centroids(centroids, pivots)

    def assign(batches):
        for part, rows, to_pivots in _parts(batches, dimensions, len(pivots)):
            cluster, distance = now.nearest(rows, to_pivots)
            yield pa.RecordBatch.from_arrays([part[key], pa.array(cluster, pa.int32()), pa.array(distance)],
                                             [key, "cluster", "distance"])

    assigned = measured.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long").checkpoint()
    total = F.sum(F.col("distance").cast("decimal(38,0)"))
    by_cluster = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(total.alias("total")).collect()}
    fits = lambda n: int(n) if n < 1 << 63 else None
    digest = lambda c: sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    facts = spark.createDataFrame([(c, fits(n), fits(sum(by_cluster.values())), digest(c)) for c, n in by_cluster.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
