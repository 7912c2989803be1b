"""The load engine: stage batches, gate them, merge them and publish the new target.

One call loads any number of run dates. The staged batches are written once (which also cuts
the lineage, so the gate and the merge read files rather than recompute the batch), the gate
runs as one aggregate grouped by run date, and the surviving days merge in a single pass: per
key the row of the greatest run date wins, which is what loading the days one after another
gives. A day that fails the gate stops the load there: it and all later days are left out.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from briskload.operators.checks import GateFailed, first_failure, gate_rows
from briskload.operators.merge import inserted_per_day, latest_per_key, upsert_rows
from briskload.plans.batches import REJECTED, STAGED
from briskload.schema import TARGET_COLUMNS
from briskload.sources.store import VersionedTable, new_folder
from briskload.sources.target import TargetTable

log = logging.getLogger("briskload")


@dataclass
class LoadReport:
    """What a load did: the published target and the evidence for it."""

    target: DataFrame
    staged: DataFrame
    gate: list = field(default_factory=list)
    counts: list = field(default_factory=list)
    failed_ds: _dt.date | None = None
    target_path: str | None = None
    staging_path: str | None = None


def staging_table(root: str, start, end=None) -> VersionedTable:
    """The staging location of one run date, or of a range of run dates loaded together."""
    name = f"ds={start}" if end is None or end == start else f"ds={start}_to_{end}"
    return VersionedTable(f"{root.rstrip('/')}/{name}", STAGED)


def rejected_table(root: str, start, end=None) -> VersionedTable:
    """Where a load of these run dates sets aside the versions it can't take."""
    return VersionedTable(f"{staging_table(root, start, end).path}/_rejected", REJECTED)


def load(spark: SparkSession, target: DataFrame, batches: DataFrame, checks: DataFrame, *,
         start, end, staging_root: str, target_store: VersionedTable,
         stop_on_failure: bool = True, rejected: DataFrame | None = None) -> LoadReport:
    """Stage ``batches`` (staged layout) for runs ``start`` to ``end`` and merge them.

    The staging table keeps the srcdate and docdate texts that did not parse beside the 43
    columns, so nothing read is lost while the target holds only parsed dates.

    ``rejected`` (see ``operators.clean.quarantine``) is written beside the staged batches, so that
    what a run couldn't load can be mended. With ``stop_on_failure`` a failed gate raises GateFailed and nothing is published;
    otherwise the days before the first failing one are applied and the failure is reported.
    """
    staging = staging_table(staging_root, start, end)
    staging.write(batches)
    staged = staging.read(spark)
    if rejected is not None:
        rejected_table(staging_root, start, end).write(rejected)

    gate = sorted(gate_rows(staged, checks, by=["ds"]), key=lambda r: (r["ds"], r["check_id"]))
    failed = first_failure(gate)
    if failed is not None:
        log.warning("gate failed for run %s: %s", failed,
                    [(r["check_id"], r["observed"]) for r in gate
                     if r["ds"] == failed and not r["passed"]])
        if stop_on_failure:
            raise GateFailed(f"quality gate failed for run {failed}", ds=failed, report=gate)
    applied = staged.where(F.col("ds") < F.lit(failed)) if failed is not None else staged
    last_day = (failed - _dt.timedelta(days=1)) if failed is not None else end

    # The gate counted each day's rows; their sum bounds the broadcasts below.
    per_day_rows = {r["ds"]: r["batch_rows"] for r in gate}
    staged_rows = sum(n for d, n in per_day_rows.items() if failed is None or d < failed)
    start_rows = target.count()
    single_clean_day = last_day == start and _keys_clean(gate, start)
    counts = []
    if last_day >= start:
        inserted = {r["ds"]: r["inserted"] for r in
                    inserted_per_day(target, applied, staged_rows, single_clean_day).collect()}
        counts = running_counts(start, last_day, per_day_rows, inserted, start_rows)
    for r in counts:
        log.info("run %s: batch %d, before %d, inserted %d, updated %d, after %d",
                 r["ds"], r["batch_rows"], r["before"], r["inserted"], r["updated"], r["after"])

    if staged_rows == 0:
        return LoadReport(target, staged, gate, counts, failed, None, staging.path)
    # A single day that the gate saw with no NULL and no repeated uid already holds one row
    # per key; otherwise keep the latest row per key, which also keeps keys unique under a
    # lenient check spec.
    if single_clean_day:
        winners = applied.withColumn("loaded_ds", F.col("ds")).select(*TARGET_COLUMNS)
    else:
        winners = latest_per_key(applied)
    path = target_store.rewrite(target, winners, lambda t: upsert_rows(t, winners, staged_rows))
    return LoadReport(target_store.read(spark), staged, gate, counts, failed, path, staging.path)


def _keys_clean(gate: list, ds) -> bool:
    """True when the gate observed neither NULL nor repeated uids in run ``ds``."""
    seen = {(r["column_name"], r["check_name"]): r["observed"] for r in gate if r["ds"] == ds}
    return seen.get(("uid", "null_check")) == 0 and seen.get(("uid", "unique_check")) == 0


def running_counts(start, end, batch_rows: dict, inserted: dict, start_rows: int) -> list:
    """Per run date from ``start`` to ``end``: batch_rows, before, inserted, updated, after.

    The inputs hold one value per run date, so the running totals are summed on the driver.
    """
    out, size, day = [], start_rows, start
    while day <= end:
        batch, new = batch_rows.get(day, 0), inserted.get(day, 0)
        out.append(Row(ds=day, batch_rows=batch, before=size, inserted=new,
                       updated=batch - new, after=size + new))
        size += new
        day += _dt.timedelta(days=1)
    return out


def run_folders(spark: SparkSession, job: str) -> tuple[str, TargetTable]:
    """A fresh staging root and target table for one run of ``job``."""
    root = new_folder(spark, job)
    return f"{root}/staging", TargetTable(f"{root}/target")
