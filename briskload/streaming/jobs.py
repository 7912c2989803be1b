"""Streams over whole tables: their rows are written as files that arrive, and drained.

Archived responses become the days of a raw archive, and feed rows files per arrival day. Each job
then runs its streaming load over them until nothing is left, as a lasting stream would day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from briskload.operators.window import feed_run_range, run_calendar
from briskload.plans.archive import archive_days
from briskload.plans.loads import read_target
from briskload.schema import TARGET_COLUMNS
from briskload.sources.archive import RawArchive
from briskload.sources.store import new_folder
from briskload.sources.tables import ARCHIVE, CHECKS, FAULTY, FEED, RERUNS, read_table
from briskload.streaming.archive_stream import ArchiveStreamLoad
from briskload.streaming.feed_stream import FeedStreamLoad, RunCountStream

# Most feed rows in one file of a day's arrivals: some 100 MB.
ARRIVAL_ROWS = 1_000_000


def archive_all_days(spark: SparkSession, root: str, folder: str, table: str = ARCHIVE) -> RawArchive:
    """Every run of a table of responses, published in a raw archive."""
    raw = read_table(spark, root, table)
    archive = RawArchive(folder)
    archive.write(spark, raw, archive_days(raw))
    return archive


def feed_arrivals(spark: SparkSession, root: str, folder: str) -> StructType:
    """The feed's rows in files per day of arrival; returns their schema.

    A day has one file, and a large one a file per ``ARRIVAL_ROWS``, however many files the table has:
    streams take some files at a time, so scattered days would mean many more micro-batches.
    """
    feed = read_table(spark, root, FEED)
    dated = feed.withColumn("arrival_day", F.to_date("received_at"))
    sizes = dated.groupBy("arrival_day").agg(F.ceil(F.count("*") / ARRIVAL_ROWS).alias("_files")).collect()  # one row per day
    days = spark.createDataFrame(sizes, "arrival_day date, _files bigint")
    file = F.when(F.col("_files") > 1, F.pmod(F.xxhash64("seq"), "_files")).otherwise(0)
    (dated.join(F.broadcast(days), "arrival_day", "left")
     # twice as many parts as files, so that few parts get several
     .repartition(2 * sum(r["_files"] for r in sizes) or 1, "arrival_day", file)
     .select(*dated.columns).write.partitionBy("arrival_day").parquet(folder))
    return StructType(feed.schema.fields + [StructField("arrival_day", DateType())])


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """The target after every archived day was applied once, as it arrived."""
    work = new_folder(spark, "incremental_load")
    archive = archive_all_days(spark, root, f"{work}/archive")
    job = ArchiveStreamLoad(spark, archive.root, f"{work}/load", read_target(spark, root),
                            read_table(spark, root, CHECKS))
    return job.run(f"{work}/checkpoint", days_per_trigger=7).select(*TARGET_COLUMNS)


def _faulty_load(spark: SparkSession, root: str, work: str) -> tuple[ArchiveStreamLoad, RawArchive]:
    archive = archive_all_days(spark, root, f"{work}/archive", FAULTY)
    return ArchiveStreamLoad(spark, archive.root, f"{work}/load", read_target(spark, root), read_table(spark, root, CHECKS)), archive


def incremental_load_failure(spark: SparkSession, root: str) -> DataFrame:
    """The target that readers find after the stream stopped at a day that fails its gate."""
    work = new_folder(spark, "incremental_load_failure")
    job, _ = _faulty_load(spark, root, work)
    return job.run_or_stop(f"{work}/checkpoint", days_per_trigger=3).select(*TARGET_COLUMNS)


def resume_after_rerun(spark: SparkSession, root: str) -> DataFrame:
    """The target after a stopped stream got its failed day again, and went on as far as it could."""
    work = new_folder(spark, "resume_after_rerun")
    job, archive = _faulty_load(spark, root, work)
    job.run_or_stop(f"{work}/checkpoint", days_per_trigger=3)
    reruns = read_table(spark, root, RERUNS)
    archive.write(spark, reruns, archive_days(reruns))
    return job.run_or_stop(f"{work}/checkpoint", days_per_trigger=3).select(*TARGET_COLUMNS)


def feed_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """The target kept current from the feed, late rows included."""
    work = new_folder(spark, "feed_stream_load")
    feed = read_table(spark, root, FEED)
    first_run, _ = feed_run_range(feed)
    schema = feed_arrivals(spark, root, f"{work}/arrivals")
    job = FeedStreamLoad(spark, feed.schema, f"{work}/load", read_target(spark, root),
                         read_table(spark, root, CHECKS), first_run=first_run)
    out = job.run(f"{work}/arrivals", f"{work}/checkpoint", files_per_trigger=6,
                  source_schema=schema)
    return out.select(*TARGET_COLUMNS)


def stream_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many rows, ids and late rows each run's window holds, counted as they arrive."""
    work = new_folder(spark, "stream_run_counts")
    feed = read_table(spark, root, FEED)
    first_run, last_run = feed_run_range(feed)
    schema = feed_arrivals(spark, root, f"{work}/arrivals")
    job = RunCountStream(spark, f"{work}/counts", first_run, last_run)
    counts = job.run(f"{work}/arrivals", schema, f"{work}/checkpoint", files_per_trigger=6)
    cal = run_calendar(spark, first_run, last_run)
    return cal.join(counts, "ds", "left").select(
        "ds", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "ids", "late_rows")])
