"""Jobs over the archive of raw lookup responses: scan, archive, flatten, clean and audit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briskload.functions.text import to_key
from briskload.operators.envelope import envelope_entries, envelope_index, has_member, parse_entries
from briskload.operators.merge import compare_columns
from briskload.operators.window import as_date, filter_window as filter_window_op
from briskload.operators.window import window_bounds as bounds_of
from briskload.plans.batches import archive_batches, archive_records, archive_rejected, feed_batches
from briskload.plans.load import load, staging_table
from briskload.plans.loads import current_target, target_folders
from briskload.schema import RECORD_FIELDS, TARGET_COLUMNS, TARGET_RECORD
from briskload.sources import csv as csv_sink
from briskload.sources.archive import RawArchive
from briskload.sources.store import new_folder
from briskload.sources.tables import ARCHIVE, CHECKS, FEED, read_table

log = logging.getLogger("briskload")

ARCHIVE_COLUMNS = ["ds", "chunk_no", "fetched_at", "body"]


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ARCHIVE)


def archive_days(archive: DataFrame) -> list:
    """The run dates the archive holds (one value per day: a small list)."""
    return sorted(r["ds"] for r in archive.select("ds").distinct().collect())


def latest_archive_day(archive: DataFrame):
    day = archive.agg(F.max("ds")).first()[0]
    if day is None:
        raise ValueError("the archive is empty; give the run date explicitly")
    return day


def read_raw(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Archived responses of the chosen run dates (default all), bodies unchanged."""
    archive = _archive(spark, root).select(*ARCHIVE_COLUMNS)
    if days is None:
        return archive
    return archive.where(F.col("ds").isin([as_date(d) for d in days]))


def archive_raw(spark: SparkSession, root: str, days=None, archive_path: str | None = None) -> DataFrame:
    """Archive the chosen days (default all) in a folder per run date and read them back.

    With ``archive_path`` they go to the lasting archive there, where they replace what it held of
    these days; otherwise the archive gets a folder of its own.
    """
    archive = _archive(spark, root)
    days = archive_days(archive) if days is None else [as_date(d) for d in days]
    store = RawArchive(archive_path or new_folder(spark, "raw_archive"))
    store.write(spark, archive, days)
    return store.read(spark, days)


def explode_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Every record entry of every response, in written order, the index entry left out."""
    entries = envelope_entries(_archive(spark, root))
    uid = F.from_json("entry_json", "uid string")["uid"]
    return entries.select("ds", "chunk_no", "entry_pos", "entry_key", uid.alias("uid"),
                          has_member("entry_json", "error").alias("has_error"))


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    """Each archived record entry as the 43 raw record columns, read by field name."""
    return archive_records(_archive(spark, root))


def _clean_day(spark: SparkSession, root: str, ds):
    archive = _archive(spark, root)
    ds = as_date(ds) if ds is not None else latest_archive_day(archive)
    return ds, archive_batches(archive.where(F.col("ds") == F.lit(ds)))


def clean_batch(spark: SparkSession, root: str, ds=None) -> DataFrame:
    """One day of responses as a clean batch, staged with the optional dates that did not parse.

    The staging table keeps ``srcdate_unparsed`` and ``docdate_unparsed`` beside the 43 columns;
    the returned batch is the 43 columns alone.
    """
    ds, batch = _clean_day(spark, root, ds)
    staging = staging_table(f"{new_folder(spark, 'clean_batch')}/staging", ds)
    staging.write(batch)
    return staging.read(spark).select(*RECORD_FIELDS)


def daily_load_from_archive(spark: SparkSession, root: str, ds=None,
                            target_path: str | None = None) -> DataFrame:
    """One daily run from the archive: clean the day's responses, gate them, upsert."""
    ds, batch = _clean_day(spark, root, ds)
    staging_root, store = target_folders(spark, "daily_load_from_archive", target_path)
    report = load(spark, current_target(spark, root, store), batch, read_table(spark, root, CHECKS),
                  start=ds, end=ds, staging_root=staging_root, target_store=store,
                  rejected=archive_rejected(_archive(spark, root).where(F.col("ds") == F.lit(ds))))
    return report.target.select(*TARGET_COLUMNS)


def backfill_from_archive(spark: SparkSession, root: str, start=None, end=None,
                          target_path: str | None = None, table: str = ARCHIVE) -> DataFrame:
    """Replay every archived run (or those from ``start`` to ``end``) in one job."""
    archive = read_table(spark, root, table)
    bounds = archive.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).first()
    start = as_date(start) if start is not None else bounds["lo"]
    end = as_date(end) if end is not None else bounds["hi"]
    chosen = archive.where((F.col("ds") >= F.lit(start)) & (F.col("ds") <= F.lit(end)))
    staging_root, store = target_folders(spark, "backfill_from_archive", target_path)
    report = load(spark, current_target(spark, root, store), archive_batches(chosen),
                  read_table(spark, root, CHECKS), start=start, end=end,
                  staging_root=staging_root, target_store=store, stop_on_failure=False)
    if report.failed_ds is not None:
        log.error("archive replay stopped at run %s", report.failed_ds)
    return report.target.select(*TARGET_COLUMNS)


def distinct_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Entries, exact distinct integer uids and error entries over the whole archive."""
    entries = envelope_entries(_archive(spark, root))
    e = entries.withColumn("uid", F.from_json("entry_json", "uid string")["uid"]).select(
                       to_key("uid").alias("uid"),
                       has_member("entry_json", "error").alias("has_error"))
    return e.agg(F.count("*").alias("entries"), F.count_distinct("uid").alias("distinct_uids"),
                 F.count_if("has_error").cast("bigint").alias("error_entries"))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per run: record members the schema does not know, known fields missing, error entries."""
    entries = envelope_entries(_archive(spark, root))
    keys = F.json_object_keys("entry_json")
    known = F.array(*[F.lit(f) for f in RECORD_FIELDS])
    e = entries.select("ds", keys.alias("keys"))
    err = F.array_contains("keys", "error")
    drift = e.select("ds", F.explode(
        F.when(err, F.array(F.struct(F.lit("error").alias("field"), F.lit("error").alias("kind"))))
        .otherwise(F.concat(
            F.transform(F.array_except("keys", known),
                        lambda x: F.struct(x.alias("field"), F.lit("unknown").alias("kind"))),
            F.transform(F.array_except(known, "keys"),
                        lambda x: F.struct(x.alias("field"), F.lit("missing").alias("kind"))))))
        .alias("d"))
    return drift.groupBy("ds", F.col("d.field").alias("field"), F.col("d.kind").alias("kind")).agg(
        F.count("*").alias("entries"))


def archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per run: bodies, listed and actual entries, distinct uids, mismatched index lists."""
    idx = envelope_index(_archive(spark, root))
    per_body = idx.select(
        "ds", "fetched_at", "entry_uids",
        F.coalesce(F.size("listed_uids"), F.lit(0)).alias("listed"),
        F.size("entry_uids").alias("entries"),
        (~F.coalesce(F.col("listed_uids") == F.col("entry_uids"), F.lit(False))).alias("mism"))
    per_day = per_body.groupBy("ds").agg(
        F.count("*").alias("bodies"), F.sum("listed").cast("bigint").alias("listed"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.count_if("mism").cast("bigint").alias("mismatched_bodies"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    uids = per_body.select("ds", F.explode("entry_uids").alias("uid")).groupBy("ds").agg(
        F.count_distinct("uid").alias("distinct_uids"))
    out = per_day.join(uids, "ds", "left")
    return out.select("ds", "bodies", "listed", "entries",
                      F.coalesce("distinct_uids", F.lit(0)).cast("bigint").alias("distinct_uids"),
                      "mismatched_bodies", "first_fetch", "last_fetch")


def window_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each archived run date with its window bounds as YYYY/MM/DD text."""
    return bounds_of(_archive(spark, root).select("ds").distinct())


def concat_batches(spark: SparkSession, root: str, ds=None) -> DataFrame:
    """A run's feed window rows and archived entries, aligned by column name, nothing removed."""
    archive = _archive(spark, root)
    ds = as_date(ds) if ds is not None else latest_archive_day(archive)
    cols = ["uid", "pubdate", "epubdate", "sortpubdate", "title"]
    feed_rows = filter_window_op(read_table(spark, root, FEED), ds).select(*cols)
    day = archive.where(F.col("ds") == F.lit(ds))
    entries = parse_entries(envelope_entries(day), keep=[]).select(*cols)
    return (feed_rows.withColumn("source", F.lit("feed"))
            .unionByName(entries.withColumn("source", F.lit("archive")),
                         allowMissingColumns=True)
            .select("source", *cols))


def route_equivalence(spark: SparkSession, root: str) -> DataFrame:
    """Per archived run, the ids whose clean batch differs between archive and feed routes."""
    archive = _archive(spark, root)
    bounds = archive.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).first()
    days = archive.select("ds").distinct()
    a = archive_batches(archive).select("ds", *RECORD_FIELDS).alias("a")
    f = (feed_batches(read_table(spark, root, FEED), bounds["lo"], bounds["hi"])
         .join(F.broadcast(days), "ds", "left_semi").select("ds", *RECORD_FIELDS).alias("f"))
    j = a.join(f, (F.col("a.ds") == F.col("f.ds")) & (F.col("a.uid") == F.col("f.uid")), "full")
    status = (F.when(F.col("f.uid").isNull(), F.lit("archive_only"))
              .when(F.col("a.uid").isNull(), F.lit("feed_only"))
              .when(compare_columns("a", "f", RECORD_FIELDS) > 0, F.lit("different")))
    return j.select(F.coalesce("a.ds", "f.ds").alias("ds"),
                    F.coalesce("a.uid", "f.uid").alias("uid"),
                    status.alias("status")).where(F.col("status").isNotNull())


def export_daily_csv(spark: SparkSession, root: str, ds=None) -> DataFrame:
    """Export a run's clean batch as headed CSV in a folder per ds, and read it back."""
    ds, batch = _clean_day(spark, root, ds)
    out = f"{new_folder(spark, 'csv_export')}/csv"
    csv_sink.write_day(batch.select(*RECORD_FIELDS), out, ds)
    back = csv_sink.read_day(spark, out, ds)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in TARGET_RECORD], "ds")
