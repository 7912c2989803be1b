"""Apply each newly archived day of lookup responses once, as it is published.

The stream follows the archive's day markers (``_published``), which appear only after a day's
responses are fully written, so a day is applied whole or not at all. Each micro-batch reads the
named day folders as a batch, cleans them and hands them to the run ledger, which gates each day and
keeps, per uid, the row of the greatest day, in whatever order days arrive. A day that fails its gate
stops the stream: the days before it are applied, it and later ones are not. The ledger remembers it,
and a restart stops there again until the archive holds new content for that day.
"""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from briskload.operators.checks import GateFailed
from briskload.plans.batches import archive_batches
from briskload.sources.archive import MARKER, RawArchive, read_day_folders
from briskload.sources.store import exists
from briskload.streaming.run_ledger import RunLedger

log = logging.getLogger("briskload")


class ArchiveStreamLoad:
    """Keeps a versioned target current from a raw archive's published days."""

    def __init__(self, spark: SparkSession, archive_root: str, work_root: str,
                 initial_target: DataFrame, checks: DataFrame):
        self.spark = spark
        self.archive = RawArchive(archive_root)
        self.ledger = RunLedger(spark, work_root, initial_target, checks)

    def current(self) -> DataFrame:
        return self.ledger.current()

    def apply_batch(self, markers: DataFrame, batch_id: int) -> None:
        """Stage, gate and merge the days of one trigger together, in one target version."""
        # One marker per published day in this trigger: a short list.
        days = sorted(r["ds"] for r in markers.select("ds").distinct().collect())
        if not days:
            return
        current = self.archive.current(self.spark)
        paths = [current[d] for d in days]
        newest = max(p.split("/_data/")[1].split("/")[0] for p in paths)
        self.ledger.apply(
            lambda: archive_batches(read_day_folders(self.spark, [p for p in paths if exists(self.spark, p)])),
            days, f"{days[0]}-{days[-1]}-{newest}")
        broken = self.ledger.failure()
        if broken:
            rules = ", ".join(f"{r['check_name']} of {r['column_name']} found {r['observed']}" for r in broken)
            raise GateFailed(f"quality gate failed for archived run {broken[0]['ds']}: {rules}", ds=broken[0]["ds"], report=broken)

    def run(self, checkpoint: str, days_per_trigger: int | None = None) -> DataFrame:
        """Process every published day not yet applied, then return the current target."""
        reader = self.spark.readStream.schema(MARKER)
        if days_per_trigger:
            reader = reader.option("maxFilesPerTrigger", days_per_trigger)
        stream = reader.json(self.archive.markers)
        query = (stream.writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.current()

    def run_or_stop(self, checkpoint: str, days_per_trigger: int | None = None) -> DataFrame:
        """As ``run``, but a day that fails its gate is logged and ends the run with the target before it."""
        try:
            return self.run(checkpoint, days_per_trigger)
        except StreamingQueryException:
            broken = self.ledger.failure()
            if not broken:
                raise
            log.error("archived run %s failed %s of %s; it and later ones aren't applied",
                      broken[0]["ds"], broken[0]["check_name"], broken[0]["column_name"])
            return self.current()
