"""Mixing sources to target weights by balanced sampling with the cube method.

A source's target over its size says how often each of its documents is taken on average. The
whole part is taken outright. The fraction becomes an inclusion probability, and the cube method
moves these probabilities to 0 or 1 along directions that change neither the expected number of
documents nor that of words, until a few documents of a source are undecided. Of all ways to
decide those, the one nearest to the expected size is taken.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briskload.llm.tables import BROADCAST_ROWS, narrow, word_count, written

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
GROUP_ROWS = 20_000
LANDING = 12  # documents of a source left for the last decision
_NEAR = 1e-9


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Words to take from each source, sharing the sum of all sizes.

    Sources in code point order, NULL last, weigh `weights` in turn. A target stops at
    `max_repeats` times its source's size; the excess is shared again by weight.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), names
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > max_repeats * sizes[s]]
        for s in full or open_:
            targets[s] = float(max_repeats * sizes[s]) if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets] if full else []
    return targets


def balance(chance: list[float], size: list[int], rng: random.Random, leave: int = 2) -> list[float]:
    """Moves the chances to 0 or 1, keeping their sum and the expected size; `leave` may stay between."""
    chance, waiting = list(chance), []
    for i, p in enumerate(chance):
        if not _NEAR < p < 1 - _NEAR:
            continue
        waiting.append(i)
        if len(waiting) <= leave:
            continue
        held, waiting = waiting[:3], waiting[3:]
        a, b, c = (size[j] for j in held)
        # the direction in which neither the sum of chances nor that of expected sizes changes
        way = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        up = down = float("inf")
        for j, w in zip(held, way, strict=True):
            if w:
                room = (1 - chance[j], chance[j]) if w > 0 else (chance[j], 1 - chance[j])
                up, down = min(up, room[0] / abs(w)), min(down, room[1] / abs(w))
        step = up if rng.random() * (up + down) < down else -down
        for j, w in zip(held, way, strict=True):
            moved = chance[j] + step * w
            chance[j] = 0.0 if moved < _NEAR else 1.0 if moved > 1 - _NEAR else moved
        waiting = [j for j in held if 0 < chance[j] < 1] + waiting
    return chance


def land(chance: list[float], size: list[int]) -> list[float]:
    """Decides the few chances left: the choice nearest to the expected size, then to their sum."""
    between = [i for i, p in enumerate(chance) if 0 < p < 1]
    choices = (np.arange(1 << len(between))[:, None] >> np.arange(len(between))) & 1
    moved = choices - np.array([chance[i] for i in between])
    off = np.abs(moved @ np.array([size[i] for i in between], dtype=float)), np.abs(moved.sum(axis=1))
    out = list(chance)
    for i, t in zip(between, choices[np.lexsort(off[::-1])[0]], strict=True):
        out[i] = float(t)
    return out


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, carry: tuple[str, ...] = ()) -> DataFrame:
    """How often each document enters a mix whose sources have the target weights.

    Returns key, size (words; 0 for a NULL or empty text), source_size, target (words to take from
    the source), taken (words taken, repeats counted) and copies. A source's taken words miss its
    target by less than one of its last undecided documents. Documents without words have 0 copies.
    The choice depends on keys and texts alone, so reruns agree; rows with equal keys or without one
    are sampled as rows of their own. NULL is a source like others. Sources are few enough for the
    driver to hold a row of each. Columns to `carry` follow the others.
    """
    sized = written(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                word_count(F.col(text)).alias("size"), F.xxhash64(key, text).alias("spread"), *carry), "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes = {r["source"]: r["size"] for r in found}
    targets = source_targets(sizes, weights, max_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(i, r["source"], r["size"], targets[r["source"]], targets[r["source"]] / r["size"] if r["size"] else 0.0,
          -(-r["rows"] // GROUP_ROWS)) for i, r in enumerate(sorted(found, key=lambda r: (r["source"] is None, r["source"] or "")))],
        "no int, name string, source_size bigint, target double, rate double, groups bigint")
    planned = (sized.join(F.broadcast(plan) if len(found) <= BROADCAST_ROWS else plan, F.col("source").eqNullSafe(F.col("name")))
               .withColumn("whole", F.floor(F.col("rate") + _NEAR))
               .withColumn("chance", F.when(F.col("size") > 0, F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
                           .otherwise(0.0))
               .withColumn("part", F.pmod("spread", "groups"))
               .select("key", "size", "spread", "source_size", "target", "whole", "chance", "no", "part", *carry))

    def settle(last: bool):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["key", "size", "spread"], kind="stable", na_position="first")
            size = [int(x) for x in rows["size"]]
            rng = random.Random(f"{rows['no'].iloc[0]} {rows['part'].iloc[0]}")
            chance = balance(rows["chance"].tolist(), size, rng, LANDING if last else 2)
            return rows.assign(chance=land(chance, size) if last else chance)
        return run

    done, groups = None, max([-(-r["rows"] // GROUP_ROWS) for r in found], default=1)
    while True:
        # the undecided of many groups meet in fewer groups; there are two at most from each
        planned = planned.groupBy("no", "part").applyInPandas(settle(groups == 1), planned.schema)
        if groups > 1:
            planned = written(planned, "chances")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        done = planned.where(~open_) if done is None else done.unionByName(planned.where(~open_))
        if groups == 1:
            break
        planned = planned.where(open_).withColumn("part", F.floor(F.col("part") / (GROUP_ROWS // 2)))
        groups = -(-groups // (GROUP_ROWS // 2))
    copies = (F.col("whole") + F.col("chance")).cast("int")
    copies = F.when(F.col("size") > 0, copies).otherwise(0)
    return done.select(F.col("key").alias(key), "size", "source_size", "target",
                       (copies * F.col("size")).alias("taken"), copies.alias("copies"), *carry)


def take_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of docs, each as often as the mix of sources takes it.

    Rows are told apart by a number of their own, so keys may be NULL or repeat.
    """
    numbered = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    mixed = mix_sources(numbered, key, text, source, carry=("_row",))
    repeats = narrow(written(mixed.where("copies > 0").select("_row", F.col("copies").alias("_copies")), "copies"))
    return (numbered.join(repeats, "_row").withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))
