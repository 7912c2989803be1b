"""Exact top-k search by inner product: tiled matrix products and merged top lists.

Vectors are packed into tiles, and the tiles of candidates are dealt to branches. A copy of each tile
of queries goes to every branch and meets each tile of candidates there once; the matrix product of
the two is cut to the best k per query at once. The short lists of the branches are merged in a tree
whose nodes join a bounded number of lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 1024
FAN_IN = 16
BRANCHES = 128  # at most, as each gets a copy of all queries
SCALE = 1024.0
_LISTS = "tile bigint, branch bigint, query binary, near binary, score binary"
_NONE = np.iinfo(np.int64).min


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of vectors of one length: ids in order, and components scaled and rounded down."""
    for batch in batches:
        column = batch.column(1)
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        offsets = column.offsets.to_numpy().astype(np.int64)
        values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
        scaled = np.floor(values * SCALE)
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(scaled))])[offsets]
        size = np.diff(offsets)
        usable = (np.diff(bad) == 0) & ~column.is_null().to_numpy(zero_copy_only=False) & ~pd.isna(ids)
        for n in np.unique(size[usable]):
            rows = np.flatnonzero(usable & (size == n))
            rows = rows[np.argsort(ids[rows].astype(np.int64), kind="stable")]
            for a in range(0, len(rows), TILE):
                own = rows[a : a + TILE]
                matrix = scaled[offsets[own][:, None] + np.arange(n)]
                if np.abs(matrix).max(initial=0) < 2**15:
                    matrix = matrix.astype(np.int16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n]), pa.array([ids[own].astype(np.int64).tobytes()]), pa.array([matrix.tobytes()])],
                    names=["size", "ids", "vectors"])


def _matrix(tile: bytes, rows: int, size: int) -> np.ndarray:
    """The vectors of a tile, which holds components of two bytes if these suffice."""
    kind = np.int16 if len(tile) == 2 * rows * size else np.float64
    return np.frombuffer(tile, dtype=kind).reshape(rows, size).astype(np.float64)


def _products(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products as int64; those beyond its range stop at its ends."""
    if not queries.shape[1]:
        return np.zeros((len(queries), len(others)), dtype=np.int64)
    if np.abs(queries).max() * np.abs(others).max() * queries.shape[1] < 2.0**53:
        return (queries @ others.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(queries) @ whole(others).T
    return np.clip(exact, _NONE + 1, np.iinfo(np.int64).max).astype(np.int64)


def _best(score: np.ndarray, near: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores, ties to the smaller id; near may be one row for all."""
    near = np.broadcast_to(near, score.shape)
    if score.shape[1] > 4 * k:
        # all above the k-th score, and of its equals those with the smallest ids
        edge = -np.partition(-score.astype(np.float64), k - 1, axis=1)[:, k - 1 : k]
        cut = np.where(score.astype(np.float64) >= edge, near, np.iinfo(np.int64).max)
        keep = min(score.shape[1], int((cut != np.iinfo(np.int64).max).sum(axis=1).max()))
        if keep < score.shape[1]:
            some = np.argpartition(cut, keep - 1, axis=1)[:, :keep]
            score = np.where(np.take_along_axis(cut, some, 1) != np.iinfo(np.int64).max,
                             np.take_along_axis(score, some, 1), _NONE)
            near = np.take_along_axis(near, some, 1)
    order = np.argsort(near, axis=1, kind="stable")
    score, near = np.take_along_axis(score, order, 1), np.take_along_axis(near, order, 1)
    order = np.argsort(~score, axis=1, kind="stable")[:, :k]  # ~x falls as x rises, without overflow
    return np.take_along_axis(score, order, 1), np.take_along_axis(near, order, 1)


def _bytes(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x, dtype=np.int64).tobytes()


def _long(x: bytes) -> np.ndarray:
    return np.frombuffer(x, dtype=np.int64)


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 10, key: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """For each query vector the k candidates with the highest inner product, searched exactly.

    Components become floor(1024 * x), so scores are whole numbers. Returns query_id, rank (from
    1), `key` and score; ties go to the smaller key, and a candidate with the query's own key
    doesn't count. Vectors that are NULL or hold a NULL or non-finite component, or have no key,
    take no part; vectors of different lengths don't meet. A query without candidates has no rows.
    Repeated rows of a candidate each take a rank.
    """
    shards = min(int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), BRANCHES)
    tiles = "size bigint, ids binary, vectors binary"
    asked = (queries.select(F.col(key).cast("bigint"), vector).repartition(1 + shards // 16, F.xxhash64(key))
             .mapInArrow(_pack, tiles)
             .select("size", F.xxhash64("ids").alias("tile"), F.col("ids").alias("q_ids"),
                     F.col("vectors").alias("q_vectors"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("branch")))
    stored = (candidates.select(F.col(key).cast("bigint"), vector).mapInArrow(_pack, tiles)
              .withColumn("branch", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int")))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, best = None, None

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([last[0]]), pa.array([last[1]], type=pa.int64()), pa.array([last[2]]),
                 pa.array([_bytes(best[1])]), pa.array([_bytes(best[0])])],
                names=["tile", "branch", "query", "near", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                size, tile, branch, q_ids, q_vectors, ids, vectors = (c[row].as_py() for c in batch.columns)
                query, near = _long(q_ids), _long(ids)
                score = _products(_matrix(q_vectors, len(query), size), _matrix(vectors, len(near), size))
                score[query[:, None] == near] = _NONE
                own = _best(score, near[None, :], k)
                # the candidates of a tile of queries follow each other, so one list is enough for them
                if last == (tile, branch, q_ids):
                    best = _best(*(np.concatenate(pair, axis=1) for pair in zip(best, own, strict=True)), k)
                else:
                    if last:
                        yield found()
                    last, best = (tile, branch, q_ids), own
        if last:
            yield found()

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        query = lists["query"].iloc[0]
        rows = len(query) // 8
        score = np.concatenate([_long(x).reshape(rows, -1) for x in lists["score"]], axis=1)
        near = np.concatenate([_long(x).reshape(rows, -1) for x in lists["near"]], axis=1)
        score, near = _best(score, near, k)
        return pd.DataFrame({"tile": lists["tile"].iloc[:1], "branch": lists["branch"].iloc[:1],
                             "query": [query], "near": [_bytes(near)], "score": [_bytes(score)]})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query = _long(batch.column("query")[row].as_py())
                score = _long(batch.column("score")[row].as_py()).reshape(len(query), -1)
                near = _long(batch.column("near")[row].as_py()).reshape(len(query), -1)
                found = score != _NONE
                rank = np.broadcast_to(np.arange(1, score.shape[1] + 1, dtype=np.int32), score.shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query, found.sum(axis=1))), pa.array(rank[found]),
                     pa.array(near[found]), pa.array(score[found])], names=["query_id", "rank", key, "score"])

    # never broadcast: the copies of the queries are many times what the planner sees of them
    lists = (asked.hint("merge").join(stored, ["branch", "size"])
             .select("size", "tile", "branch", "q_ids", "q_vectors", "ids", "vectors").mapInArrow(multiply, _LISTS))
    while True:
        # a single branch has a list from each of its tiles too
        shards = -(-shards // FAN_IN)
        lists = (lists.withColumn("branch", F.floor(F.col("branch") / FAN_IN))
                 .groupBy("tile", "branch").applyInPandas(merge, _LISTS))
        if shards == 1:
            break
    return lists.mapInArrow(unpack, f"query_id bigint, rank int, `{key}` bigint, score bigint")
