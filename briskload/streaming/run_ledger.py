"""The target as the net effect of staged runs, which may come late, fail or be replaced.

Every run's batch and its gate verdict are stored by run date. The target holds, per uid, the row of
the greatest run before the first one that fails its gate, else the starting row. So a failing run
holds back all later ones, also after a restart, and once a rerun replaces its batch, the waiting runs
count too. Only uids whose row may change are rebuilt. All writes are named by micro-batch and content,
so one that is repeated after a crash goes on where it stopped.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from briskload.operators.checks import first_failure, gate_rows
from briskload.operators.merge import BROADCAST_KEYS, latest_per_key
from briskload.plans.batches import STAGED
from briskload.schema import KEY, TARGET_COLUMNS
from briskload.sources.archive import DayStore
from briskload.sources.store import VersionedTable
from briskload.sources.target import TargetTable

log = logging.getLogger("briskload")

KEYS = StructType([StructField(KEY, LongType())])
VERDICTS = StructType([
    StructField("ds", DateType()), StructField("check_id", LongType()), StructField("column_name", StringType()),
    StructField("check_name", StringType()), StructField("observed", LongType()), StructField("passed", BooleanType()),
])
_NEVER = _dt.date.max


def upsert_newer(target: DataFrame, batch: DataFrame, rows: int | None = None) -> DataFrame:
    """Merge ``batch`` (target layout) where its ``loaded_ds`` is not older than the target's."""
    t = target.select(*TARGET_COLUMNS)
    newer = t.select(KEY, F.col("loaded_ds").alias("_t_ds"))
    keys = batch.select(KEY, F.col("loaded_ds").alias("_b_ds"))
    if rows is not None and rows <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    blocked = newer.join(keys, KEY).where(F.col("_t_ds") > F.col("_b_ds")).select(KEY)
    effective = batch.join(blocked, KEY, "left_anti")
    own = effective.select(KEY)
    kept = t.join(F.broadcast(own) if rows is not None and rows <= BROADCAST_KEYS else own, KEY, "left_anti")
    return kept.unionByName(effective.select(*TARGET_COLUMNS))


class Verdicts(VersionedTable):
    """The gate's verdict on every run: one row per run and rule, so few enough for the driver."""

    def __init__(self, path: str):
        super().__init__(path, VERDICTS)

    def failure(self, spark: SparkSession) -> list:
        """The broken rules of the first run that fails its gate; empty if none does."""
        broken = self.read(spark).where("NOT passed").collect()
        first = first_failure(broken)
        return [r for r in broken if r["ds"] == first]

    def replaced(self, before: list, gate: list[dict], days: list) -> list[tuple]:
        """The verdicts ``before`` with those of ``days`` replaced by a new gate report."""
        return [tuple(r) for r in before if r["ds"] not in days] + [tuple(g[f] for f in VERDICTS.fieldNames()) for g in gate]

    def save(self, spark: SparkSession, rows: list[tuple], label: str) -> None:
        self.write(spark.createDataFrame(rows, VERDICTS).coalesce(1), label=label)


def first_stop(verdicts: list) -> _dt.date:
    """The first run that fails its gate; a day that never comes if none does."""
    return min((r[0] for r in verdicts if not r[-1]), default=_NEVER)


class RunLedger:
    """Staged runs, their verdicts and the target that follows from them, under one folder."""

    def __init__(self, spark: SparkSession, work_root: str, initial_target: DataFrame, checks: DataFrame):
        self.spark = spark
        self.work = work_root.rstrip("/")
        self.initial = initial_target.select(*TARGET_COLUMNS)
        self.checks = checks
        self.runs = DayStore(f"{self.work}/staged_runs", StructType([f for f in STAGED.fields if f.name != "ds"]))
        self.verdicts = Verdicts(f"{self.work}/verdicts")
        self.target = TargetTable(f"{self.work}/target")

    def current(self) -> DataFrame:
        if self.target.latest_path(self.spark) is None:
            return self.initial
        return self.target.read(self.spark)

    def failure(self) -> list:
        """The broken rules of the first run that fails its gate; empty if none does."""
        return self.verdicts.failure(self.spark)

    def apply(self, batch: Callable[[], DataFrame], days: list, version: str) -> None:
        """Make ``batch()`` (staged layout) the content of runs ``days`` and bring the target up to date."""
        spark, days = self.spark, sorted(days)
        if not days or self.target.has(spark, version):
            return
        fresh = VersionedTable(f"{self.work}/batches/b={version}", STAGED)
        if fresh.latest_path(spark) is None:
            fresh.write(batch())
        staged = fresh.read(spark)
        gate = gate_rows(staged, self.checks, by=["ds"])
        before = self.verdicts.read(spark).collect()  # one row per run and rule
        after = self.verdicts.replaced(before, gate, days)
        stopped, stop = first_stop(before), first_stop(after)
        held = self.runs.current(spark)
        new_runs = stopped == stop == _NEVER and not set(days) & set(held)

        # Saved before the runs are replaced, so that a repeated attempt still knows the old ones.
        saved = VersionedTable(f"{self.work}/batches/b={version}-keys", KEYS)
        if saved.latest_path(spark) is None:
            moved = [d for d in held if d in days or min(stopped, stop) <= d < max(stopped, stop)]
            changed = staged.select(KEY) if not moved else staged.select(KEY).unionByName(self.runs.read(spark, moved).select(KEY))
            saved.write(changed.where(F.col(KEY).isNotNull()).distinct())
        if not all(f"/_data/{version}/" in held.get(d, "") for d in days):
            self.runs.write(spark, staged, days, version=version)
        if not self.verdicts.has(spark, version):
            self.verdicts.save(spark, after, version)

        keys = saved.read(spark)
        size = keys.count()
        if not size or (stop <= days[0] and stop == stopped):
            return
        if new_runs:
            rows = latest_per_key(staged)
            self.target.rewrite(self.initial, keys, lambda t: upsert_newer(t, rows, size), label=version)
        else:
            self.target.rewrite(self.initial, keys, lambda t: self._rebuilt(t, keys, size, stop), label=version)
        log.info("runs %s to %s applied: %d uids looked at", days[0], days[-1], size)

    def _rebuilt(self, target: DataFrame, keys: DataFrame, size: int, stop) -> DataFrame:
        """The target's rows with those of ``keys`` worked out from the start and all runs before ``stop``."""
        keys = F.broadcast(keys) if size <= BROADCAST_KEYS else keys
        counted = self.runs.read(self.spark).where(F.col("ds") < F.lit(stop)).join(keys, KEY, "left_semi")
        rows = latest_per_key(counted)
        start = self.initial.join(keys, KEY, "left_semi").join(rows.select(KEY), KEY, "left_anti")
        return (target.select(*TARGET_COLUMNS).join(keys, KEY, "left_anti")
                .unionByName(rows.select(*TARGET_COLUMNS)).unionByName(start))


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps as long as its checkpoint; a new checkpoint starts a new stream."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"][:8]
