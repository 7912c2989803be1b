"""Upsert of staged batches into a current-state table keyed by ``uid``.

Matched keys get the staged row whole, NULLs included; new keys are inserted; keys only in the
target stay; nothing is deleted. The merge is an anti join of the target with the batch keys and
a union with the batch. The batch side is broadcast only when its row count, known from the gate,
is under ``BROADCAST_KEYS``; otherwise both sides are shuffled on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briskload.operators.clean import keep_last
from briskload.schema import KEY, RECORD_FIELDS, TARGET_COLUMNS

# Most batch keys broadcast to every executor: 8-byte keys, a few tens of megabytes at most.
BROADCAST_KEYS = 2_000_000


def _keys(staged: DataFrame, rows: int | None) -> DataFrame:
    keys = staged.select(KEY)
    if rows is not None and rows <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return keys


def with_loaded_ds(staged: DataFrame, ds) -> DataFrame:
    """The staged rows in target layout, stamped with the run that writes them."""
    return staged.select(*RECORD_FIELDS, F.lit(ds).cast("date").alias("loaded_ds"))


def merge_updates(target: DataFrame, staged: DataFrame, ds) -> DataFrame:
    """Staged rows whose key the target holds: the rows an upsert overwrites."""
    return with_loaded_ds(staged, ds).join(target.select(KEY), KEY, "left_semi")


def merge_inserts(target: DataFrame, staged: DataFrame, ds) -> DataFrame:
    """Staged rows whose key is new to the target: the rows an upsert adds."""
    return with_loaded_ds(staged, ds).join(target.select(KEY), KEY, "left_anti")


def upsert_rows(target: DataFrame, batch: DataFrame, rows: int | None = None) -> DataFrame:
    """Merge ``batch`` (target layout, unique keys) into ``target``."""
    kept = target.select(*TARGET_COLUMNS).join(_keys(batch, rows), KEY, "left_anti")
    return kept.unionByName(batch.select(*TARGET_COLUMNS))


def upsert(target: DataFrame, staged: DataFrame, ds, rows: int | None = None) -> DataFrame:
    """Merge one staged day into the target, stamping ``loaded_ds = ds``."""
    return upsert_rows(target, with_loaded_ds(staged, ds), rows)


def latest_per_key(batches: DataFrame) -> DataFrame:
    """Across staged days (column ``ds``), the row of the greatest day per key.

    Loading days in order makes the last writer win, so this is the net effect of many days.
    A key has at most one row per day, which bounds the rows any key brings to one task.
    """
    last = keep_last(batches, [KEY], ["ds"])
    return last.select(*RECORD_FIELDS, F.col("ds").cast("date").alias("loaded_ds"))


def inserted_per_day(target: DataFrame, batches: DataFrame, rows: int | None = None,
                     unique_keys: bool = False) -> DataFrame:
    """Per staged day (``ds``), how many keys it inserts when the days load in order.

    A key is inserted on the first day that stages it if the starting target lacks it; every
    other day that stages it updates it. The target is only scanned for the batch keys it
    already holds; with ``rows`` under the broadcast bound those keys are broadcast, so the
    target is never shuffled. With ``unique_keys`` (one day whose keys are known to be unique)
    every staged key is its own first appearance, which saves a shuffle.
    """
    if unique_keys:
        first = batches.select(KEY, "ds")
    else:
        first = batches.groupBy(KEY).agg(F.min("ds").alias("ds"))
    existing = target.select(KEY).join(_keys(first, rows), KEY, "left_semi")
    return first.join(existing, KEY, "left_anti").groupBy("ds").agg(
        F.count("*").alias("inserted"))


def compare_columns(before: str, after: str, columns: list[str]) -> F.Column:
    """How many of ``columns`` differ between two aliased rows, NULLs equal to each other."""
    diffs = [F.when(~F.col(f"{before}.{c}").eqNullSafe(F.col(f"{after}.{c}")), 1).otherwise(0)
             for c in columns]
    total = diffs[0]
    for d in diffs[1:]:
        total = total + d
    return total
