"""Jobs that mend a target: restoring a lost one, and versions that came too late for every run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from briskload.functions.text import to_key
from briskload.operators import checks as checks_op
from briskload.operators.clean import keep_last
from briskload.operators.merge import upsert_rows
from briskload.operators.window import WINDOW_DAYS, day_start
from briskload.plans.archive import backfill_from_archive
from briskload.plans.batches import STAGED, archive_batches, export_batches, stage_layout
from briskload.plans.load import staging_table
from briskload.plans.loads import create_target, target_folders
from briskload.schema import KEY, RECORD_FIELDS, TARGET_COLUMNS
from briskload.sources.store import VersionedTable, new_folder
from briskload.sources.tables import ARCHIVE, CHECKS, EXPORTS, FEED, read_table

log = logging.getLogger("briskload")

SOURCES = (EXPORTS, ARCHIVE)  # of a day in both, the first is applied first


def restore_target(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """A lost target rebuilt from the flat exports and the archived responses, day by day.

    Every source's day is a step with its own gate. A step that fails stops the restoration: it and all
    later ones aren't applied, and the log names it. Per uid the row of the last applied step wins.
    """
    work = new_folder(spark, "restore_target")
    target = create_target(spark, target_path or f"{work}/target")
    steps = VersionedTable(f"{work}/staging", StructType([*STAGED.fields, StructField("origin", IntegerType())]))
    exports, responses = export_batches(read_table(spark, root, EXPORTS)), archive_batches(read_table(spark, root, ARCHIVE))
    steps.write(exports.withColumn("origin", F.lit(0)).unionByName(responses.withColumn("origin", F.lit(1))))
    staged = steps.read(spark)

    gate = checks_op.gate_rows(staged, read_table(spark, root, CHECKS), by=["ds", "origin"])
    failed = min(((r["ds"], r["origin"]) for r in gate if not r["passed"]), default=None)
    if failed is not None:
        log.error("restoration stopped at %s of %s", SOURCES[failed[1]], failed[0])
        staged = staged.where((F.col("ds") < F.lit(failed[0])) | ((F.col("ds") == F.lit(failed[0])) & (F.col("origin") < failed[1])))
    firsts = staged.groupBy(KEY).agg(F.min(F.struct("ds", "origin")).alias("first")).groupBy("first.origin").count()
    inserted = {r["origin"]: r["count"] for r in firsts.collect()}
    for number, name in enumerate(SOURCES):
        rows = {(r["ds"]): r["batch_rows"] for r in gate if r["origin"] == number and (failed is None or (r["ds"], number) < failed)}
        log.info("%s: %d rows inserted, %d updated", name, inserted.get(number, 0), sum(rows.values()) - inserted.get(number, 0))
    last = keep_last(staged, [KEY], ["ds", "origin"])
    target.write(last.select(*RECORD_FIELDS, F.col("ds").alias("loaded_ds")))
    return target.read(spark)


def load_late_versions(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """The target with the versions that arrived after every run covering them had started.

    Starts from the replayed archive. A uid's last version counts if it was late and its required dates
    parse; its ``loaded_ds`` is the day after it arrived. The late rows are checked together, and if they
    fail the gate, the job fails and the target stays as it was.
    """
    feed = read_table(spark, root, FEED)
    loaded = backfill_from_archive(spark, root, target_path=target_path)
    narrow = feed.select("seq", "mdat", "received_at", to_key("uid").alias("_key"))
    last = keep_last(narrow, ["_key"], ["seq"]).where(F.col("received_at") >= day_start(F.col("mdat"), WINDOW_DAYS)).select("seq")
    late = keep_last(feed.join(last, "seq", "left_semi"), ["seq"], ["received_at"])
    late = stage_layout(late.withColumn("ds", F.date_add(F.to_date("received_at"), 1)))
    staging_root, store = target_folders(spark, "load_late_versions", target_path)
    staging = staging_table(staging_root, "late")
    staging.write(late)
    staged = staging.read(spark)
    gate = checks_op.gate_rows(staged, read_table(spark, root, CHECKS))
    broken = [r for r in gate if not r["passed"]]
    if broken:
        raise checks_op.GateFailed(f"late versions fail rule {broken[0]['check_id']}", report=gate)
    rows = gate[0]["batch_rows"] if gate else None
    batch = staged.withColumn("loaded_ds", F.col("ds")).select(*TARGET_COLUMNS)
    updated = batch.join(loaded.select("uid"), "uid", "left_semi").count()
    log.info("late versions: %s rows, %d of them updates", rows, updated)
    store.rewrite(loaded, batch, lambda t: upsert_rows(t, batch, rows))
    return store.read(spark)
