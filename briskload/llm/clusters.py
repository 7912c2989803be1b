"""Centroid clustering of vectors in whole numbers, with distance bounds that follow the centroids.

Every vector keeps an upper bound of the distance to its own centroid and a lower bound of that to
all others. As long as they don't cross, its cluster is known without a look at the vector. When a
centroid moves, the lower bound falls by less than the full drift: a cluster's vectors lie in a
sphere, and in the plane of the moving centroid's path and that sphere's middle, the sphere is seen
from the path under an angle. Only the part of the drift along the nearest line of sight counts.
Vectors whose bounds cross are compared with all centroids exactly.

A round reads the vectors once and gives a few sums. Bounds are written every few rounds; tasks
work out the rounds since then again, which costs little and needs nothing from lost executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briskload.llm.tables import written

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3
ROUNDS_REPEATED = 4  # bounds are written when tasks would have to work out more rounds again
_EXACT = 2.0**53
_LONGEST = np.iinfo(np.int64).max


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of each vector to each centroid; large ones as Python numbers."""
    reach = float(np.abs(vectors).max(initial=0)) + float(np.abs(centroids).max(initial=0))
    if reach * reach * max(vectors.shape[1], 1) < _EXACT:
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    x, c = vectors.astype(object), centroids.astype(object)
    return np.stack([((x - one) ** 2).sum(axis=1) for one in c], axis=1)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    For a move of length d from a to b, a point seen from the middle of the move at an angle t to it
    comes nearer by d cos(t) at most. The cluster's sphere around its old centroid bounds the angle.
    """
    drift = np.linalg.norm(new - old, axis=1)
    out = np.zeros(len(old))
    for j in np.flatnonzero(drift > 0):
        sight = old - (old[j] + new[j]) / 2
        away = np.linalg.norm(sight, axis=1)
        outside = away > radius
        away = np.where(outside, away, 1.0)
        cos = np.clip(sight @ ((new[j] - old[j]) / drift[j]) / away, -1, 1)
        sin, wide = np.sqrt(1 - cos * cos), np.where(outside, radius / away, 0.0)
        # the cosine of the angle less that under which the sphere appears; 1 if the move points into it
        nearest = np.where((cos > 0) & (sin <= wide), 1.0, cos * np.sqrt(1 - wide * wide) + sin * wide)
        nearest = np.where(outside, np.clip(nearest + 1e-7, 0, 1), 1.0)
        nearest[j] = 0.0
        out = np.maximum(out, drift[j] * nearest)
    return out


class Bounds:
    """The cluster of each vector, and the bounds that show when it may change."""

    def __init__(self, vectors: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        self.vectors, self.cluster, self.upper, self.lower = vectors, cluster, upper, lower

    def follow(self, moves: list[np.ndarray]) -> Bounds:
        """Assigns the vectors to the last of some sets of centroids; the bounds hold for the first."""
        self._scan(np.flatnonzero(self.cluster < 0), moves[0])
        for old, new in zip(moves[:-1], moves[1:], strict=True):
            radius = np.zeros(len(old))
            np.maximum.at(radius, self.cluster, self.upper)
            old, exact, new = old.astype(np.float64), new, new.astype(np.float64)
            self.lower = self.lower - loosening(old, new, radius)[self.cluster]
            self.upper = self.upper + np.linalg.norm(new - old, axis=1)[self.cluster]
            open_ = self._crossing()
            own = self.vectors[open_].astype(np.float64) - new[self.cluster[open_]]
            self.upper[open_] = np.linalg.norm(own, axis=1)
            self._scan(open_[self._crossing(open_)], exact)
        return self

    def _crossing(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Which of the rows may be as near to another centroid, with room for rounding."""
        return np.flatnonzero(self.upper[rows] * (1 + 1e-9) + 1e-5 >= self.lower[rows])

    def _scan(self, rows: np.ndarray, centroids: np.ndarray) -> None:
        if not len(rows):
            return
        squares = squared_distances(self.vectors[rows], centroids)
        nearest = squares.argmin(axis=1)  # the first of equals
        at = np.arange(len(rows))
        self.cluster[rows], self.upper[rows] = nearest, np.sqrt(squares[at, nearest].astype(np.float64))
        others = squares.astype(np.float64)
        others[at, nearest] = np.inf
        self.lower[rows] = np.sqrt(others.min(axis=1))

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """The exact squared distance of each vector to its own centroid."""
        out = np.zeros(len(self.vectors), dtype=np.int64)
        for i in np.unique(self.cluster):
            rows = self.cluster == i
            out[rows] = np.minimum(squared_distances(self.vectors[rows], centroids[i : i + 1])[:, 0], _LONGEST)
        return out


def _bounds(batch: pa.RecordBatch, dims: int) -> Bounds:
    vectors = batch.column("vector").flatten().to_numpy().reshape(-1, dims)
    cluster, upper, lower = (batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "upper", "lower"))
    return Bounds(vectors, cluster, upper, lower)


def _assigned(state: DataFrame, moves: list[np.ndarray]) -> DataFrame:
    """The same vectors with bounds for the last set of centroids."""
    dims = moves[0].shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _bounds(batch, dims).follow(moves)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("vector"), *map(pa.array, (found.cluster, found.upper, found.lower))],
                names=["key", "vector", "cluster", "upper", "lower"])

    return written(state.mapInArrow(assign, state.schema), "cluster_bounds")


def _next_centroids(state: DataFrame, moves: list[np.ndarray]) -> np.ndarray:
    """The rounded-down means of the clusters; an empty cluster's centroid stays."""
    dims = moves[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _bounds(batch, dims).follow(moves)
            for i in np.unique(found.cluster):
                own = found.vectors[found.cluster == i]
                # in two halves, so that no sum overflows
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(dims, i, dtype=np.int32)), pa.array(np.arange(dims, dtype=np.int32)),
                     pa.array(np.full(dims, len(own))), pa.array((own >> 32).sum(axis=0)), pa.array((own & 0xFFFFFFFF).sum(axis=0))],
                    names=["cluster", "place", "n", "high", "low"])

    sums = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("n", "high", "low")]
    found = state.mapInArrow(add, "cluster int, place int, n bigint, high bigint, low bigint").groupBy("cluster", "place").agg(*sums)
    centroids = moves[-1].copy()
    for row in found.collect():  # one number per cluster and component
        centroids[row["cluster"], row["place"]] = ((int(row["high"]) << 32) + int(row["low"])) // int(row["n"])
    return centroids


def cluster_vectors(vectors: DataFrame, dims: int, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assigns vectors of `dims` components to the nearest of k centroids after some rounds.

    Components become floor(1024 * x), and all that follows is exact. The first centroids are the k
    vectors whose sha256 of "seed:key" is smallest. Ties go to the centroid with the smaller number.
    Returns key, cluster, distance (squared), cluster_inertia and inertia (distance summed over the
    cluster and over all) and centroid (its components). Vectors that are NULL, of another length,
    or hold a NULL or non-finite component have no row. Sums beyond 64 bits stop at their end. Repeated rows count each; with fewer vectors
    than k there are fewer clusters, and with none no rows.
    """
    usable = f"size(`{vector}`) = {dims} AND forall(`{vector}`, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    state = written(vectors.where(usable).select(
        F.col(key).alias("key"), F.expr(f"transform(`{vector}`, x -> floor({SCALE} * double(x)))").alias("vector"),
        F.lit(-1).alias("cluster"), F.lit(0.0).alias("upper"), F.lit(0.0).alias("lower")), "cluster_vectors")
    first = (state.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256).alias("rank"), "vector")
             .orderBy("rank", "vector").limit(k).collect())
    kind = vectors.schema[key].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame([], f"`{key}` {kind}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>")

    moves = [np.array([r["vector"] for r in first], dtype=np.int64)]
    for _ in range(rounds):
        moves.append(_next_centroids(state, moves))
        if len(moves) > ROUNDS_REPEATED:
            state, moves = _assigned(state, moves), moves[-1:]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _bounds(batch, dims).follow(moves)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.cluster), pa.array(found.distances(moves[-1]))],
                                             names=[key, "cluster", "distance"])

    found = written(state.mapInArrow(measure, f"`{key}` {kind}, cluster int, distance bigint"), "clusters")
    per_cluster = {r["cluster"]: int(r["total"]) for r in
                   found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    total = sum(per_cluster.values())
    clusters = vectors.sparkSession.createDataFrame(
        [(i, min(n, _LONGEST), min(total, _LONGEST), moves[-1][i].tolist()) for i, n in per_cluster.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(clusters), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
