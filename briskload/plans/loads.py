"""Loading jobs over a folder of tables: daily runs, backfills and the merge steps alone.

Each job takes the session and the folder holding the tables (``record_feed``,
``lookup_archive``, ``summary_snapshot``, ``flat_exports``, ``column_checks``), writes what it
stages and publishes under the session's work folder (or, given ``target_path``, in a lasting
target table that later runs start from), and returns the published result.
Run dates default to what the data holds: the latest run for a daily job, every run whose
window holds a feed row for a backfill.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briskload.functions.nested import list_to_json
from briskload.functions.text import to_key
from briskload.operators import checks as checks_op
from briskload.operators import merge as merge_op
from briskload.operators.merge import compare_columns
from briskload.operators.window import as_date, feed_run_range, latest_run
from briskload.plans.batches import feed_batches, feed_rejected
from briskload.plans.load import load, run_folders, staging_table
from briskload.plans.search import DEFAULT_CAP, DEFAULT_TERM, matching_ids, search_batches
from briskload.schema import ARRAY_FIELDS, RECORD_FIELDS, TARGET_COLUMNS, TARGET_TABLE
from briskload.sources.store import new_folder
from briskload.sources.tables import CHECKS, FEED, SNAPSHOT, read_table
from briskload.sources.target import TargetTable

log = logging.getLogger("briskload")


def read_target(spark: SparkSession, root: str) -> DataFrame:
    """The starting current-state table, in target layout."""
    snap = read_table(spark, root, SNAPSHOT)
    return snap.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                             for f in TARGET_TABLE])


def target_folders(spark: SparkSession, job: str, target_path: str | None = None):
    """Staging root and target table of a load.

    With ``target_path`` the target is a lasting versioned table there (staging beside it in
    ``_staging``), so daily runs build on each other; without it a fresh work folder is used.
    """
    if target_path:
        path = target_path.rstrip("/")
        return f"{path}/_staging", TargetTable(path)
    return run_folders(spark, job)


def current_target(spark: SparkSession, root: str, store: TargetTable) -> DataFrame:
    """The newest published version of ``store``, or the snapshot under ``root`` if none."""
    return read_target(spark, root) if store.latest_path(spark) is None else store.read(spark)


def daily_load(spark: SparkSession, root: str, ds=None, target_path: str | None = None) -> DataFrame:
    """One daily run from the record feed, published as the new target.

    The run selects the feed rows modified in its two-day window, keeps each uid's last
    version, parses dates, sets invalid rows aside, stages the batch, gates it on the column checks
    and upserts the target. A failed gate raises and leaves the target as it was.
    """
    feed = read_table(spark, root, FEED)
    ds = as_date(ds) if ds is not None else latest_run(feed)
    staging_root, store = target_folders(spark, "daily_load", target_path)
    report = load(spark, current_target(spark, root, store), feed_batches(feed, ds, ds),
                  read_table(spark, root, CHECKS), start=ds, end=ds,
                  staging_root=staging_root, target_store=store, rejected=feed_rejected(feed, ds, ds))
    return report.target.select(*TARGET_COLUMNS)


def backfill_report(spark: SparkSession, root: str, start=None, end=None, job="backfill",
                    target_path: str | None = None):
    feed = read_table(spark, root, FEED)
    lo, hi = feed_run_range(feed)
    start = as_date(start) if start is not None else lo
    end = as_date(end) if end is not None else hi
    staging_root, store = target_folders(spark, job, target_path)
    return load(spark, current_target(spark, root, store), feed_batches(feed, start, end),
                read_table(spark, root, CHECKS), start=start, end=end,
                staging_root=staging_root, target_store=store, stop_on_failure=False)


def backfill(spark: SparkSession, root: str, start=None, end=None,
             target_path: str | None = None) -> DataFrame:
    """The target after the daily load of every run from ``start`` to ``end``, in one job."""
    report = backfill_report(spark, root, start, end, target_path=target_path)
    if report.failed_ds is not None:
        log.error("backfill stopped at run %s; later runs were not applied", report.failed_ds)
    return report.target.select(*TARGET_COLUMNS)


def reconcile_counts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per run loaded in order: staged rows, target size before and after, inserts, updates."""
    report = backfill_report(spark, root, start, end, job="reconcile_counts")
    schema = "ds date, batch_rows bigint, before bigint, inserted bigint, updated bigint, after bigint"
    return spark.createDataFrame([tuple(r) for r in report.counts], schema)


def snapshot_changes(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Every id of the backfilled target as inserted, updated or unchanged versus the start.

    Only rows the backfill wrote can differ from the snapshot, so only those are compared
    column by column; every other row of the target is unchanged by construction.
    """
    report = backfill_report(spark, root, start, end, job="snapshot_changes")
    after = report.target.select(*TARGET_COLUMNS)
    applied = report.staged if report.failed_ds is None else report.staged.where(
        F.col("ds") < F.lit(report.failed_ds))
    written = applied.select("uid").distinct()
    untouched = after.join(written, "uid", "left_anti").select(
        "uid", F.lit("unchanged").alias("status"), F.lit(0).alias("changed_columns"))
    touched = after.join(written, "uid", "left_semi").alias("a")
    before = read_target(spark, root).alias("b")
    j = touched.join(before, F.col("a.uid") == F.col("b.uid"), "left")
    changed = compare_columns("b", "a", RECORD_FIELDS)
    status = (F.when(F.col("b.uid").isNull(), F.lit("inserted"))
              .when(changed == 0, F.lit("unchanged")).otherwise(F.lit("updated")))
    compared = j.select(F.col("a.uid").alias("uid"), status.alias("status"),
                        F.when(F.col("b.uid").isNull(), F.lit(0)).otherwise(changed)
                        .alias("changed_columns"))
    return untouched.unionByName(compared).select(
        "uid", "status", F.col("changed_columns").cast("int").alias("changed_columns"))


def _staged_day(spark: SparkSession, root: str, ds):
    feed = read_table(spark, root, FEED)
    ds = as_date(ds) if ds is not None else latest_run(feed)
    return ds, feed_batches(feed, ds, ds).select(*RECORD_FIELDS)


def merge_updates(spark: SparkSession, root: str, ds=None) -> DataFrame:
    """The staged rows of run ``ds`` that overwrite existing target rows."""
    ds, staged = _staged_day(spark, root, ds)
    return merge_op.merge_updates(read_target(spark, root), staged, ds)


def merge_inserts(spark: SparkSession, root: str, ds=None) -> DataFrame:
    """The staged rows of run ``ds`` whose uid the target does not hold yet."""
    ds, staged = _staged_day(spark, root, ds)
    return merge_op.merge_inserts(read_target(spark, root), staged, ds)


def upsert(spark: SparkSession, root: str, ds=None) -> DataFrame:
    """Run ``ds``'s staged batch merged into the target, written as a new table version."""
    ds, staged = _staged_day(spark, root, ds)
    _, store = run_folders(spark, "upsert")
    store.write(merge_op.upsert(read_target(spark, root), staged, ds))
    return store.read(spark)


def replace_staging(spark: SparkSession, root: str, ds=None, staging_path: str | None = None) -> DataFrame:
    """Replace run ``ds``'s staging with exactly its batch, atomically, and read it back.

    With ``staging_path`` the staging is a lasting one there; otherwise it gets a folder of its own.
    """
    feed = read_table(spark, root, FEED)
    ds = as_date(ds) if ds is not None else latest_run(feed)
    staging = staging_table(staging_path or new_folder(spark, "staging"), ds)
    staging.write(feed_batches(feed, ds, ds))
    return staging.read(spark).select(*RECORD_FIELDS)


def append_batch(df: DataFrame, path: str, schema=TARGET_TABLE) -> None:
    """Append rows to a history table by column name; columns the batch lacks are NULL."""
    cols = [F.col(f.name).cast(f.dataType) if f.name in df.columns
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    df.select(*cols).write.mode("append").parquet(path)


def append_rows(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The staged batches of runs ``start`` to ``end`` appended to an empty history table."""
    feed = read_table(spark, root, FEED)
    lo, hi = feed_run_range(feed)
    start = as_date(start) if start is not None else lo
    end = as_date(end) if end is not None else hi
    path = f"{new_folder(spark, 'history')}/history"
    batches = feed_batches(feed, start, end).withColumn("loaded_ds", F.col("ds"))
    append_batch(batches, path)
    return spark.read.schema(TARGET_TABLE).parquet(path)


def target_freshness(spark: SparkSession, root: str) -> DataFrame:
    """The current-state table summarised by the run that last wrote each row."""
    t = read_target(spark, root)
    return t.groupBy("loaded_ds").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("srcdate").isNull()).cast("bigint").alias("missing_srcdate"),
        F.min("pubdate").alias("oldest_pubdate"), F.max("pubdate").alias("newest_pubdate"))


def nested_to_text(spark: SparkSession, root: str) -> DataFrame:
    """The nine list columns of the target as compact JSON text, per uid."""
    t = read_target(spark, root)
    return t.select("uid", *[list_to_json(c).alias(c) for c in ARRAY_FIELDS])


def daily_search_load(spark: SparkSession, root: str, ds=None, term: str = DEFAULT_TERM,
                      cap: int = DEFAULT_CAP, target_path: str | None = None) -> DataFrame:
    """The complete daily run on the table route: term, window, cap, lookup, clean, gate, upsert."""
    feed = read_table(spark, root, FEED)
    ds = as_date(ds) if ds is not None else latest_run(feed)
    matches = matching_ids(feed, ds, ds, term).count()
    log.info("run %s: %d matches for %r%s", ds, matches, term,
             f", truncated to {cap}" if cap is not None and matches > cap else "")
    staging_root, store = target_folders(spark, "daily_search_load", target_path)
    report = load(spark, current_target(spark, root, store), search_batches(feed, ds, ds, term, cap),
                  read_table(spark, root, CHECKS), start=ds, end=ds,
                  staging_root=staging_root, target_store=store)
    return report.target.select(*TARGET_COLUMNS)


def search_backfill(spark: SparkSession, root: str, start=None, end=None,
                    term: str = DEFAULT_TERM, cap: int | None = DEFAULT_CAP,
                    target_path: str | None = None) -> DataFrame:
    """Many days of the complete daily run caught up in one job, each with its own ids.

    With ``cap=None`` every matching id is loaded.
    """
    feed = read_table(spark, root, FEED)
    lo, hi = feed_run_range(feed)
    start = as_date(start) if start is not None else lo
    end = as_date(end) if end is not None else hi
    staging_root, store = target_folders(spark, "search_backfill", target_path)
    report = load(spark, current_target(spark, root, store), search_batches(feed, start, end, term, cap),
                  read_table(spark, root, CHECKS), start=start, end=end,
                  staging_root=staging_root, target_store=store, stop_on_failure=False)
    if report.failed_ds is not None:
        log.error("catch-up stopped at run %s", report.failed_ds)
    return report.target.select(*TARGET_COLUMNS)


def create_target(spark: SparkSession, path: str) -> TargetTable:
    """Create an empty current-state table (43 typed columns and ``loaded_ds``) at ``path``.

    The key is enforced by the quality gate and the merge, not by the file format.
    """
    table = TargetTable(path)
    if table.latest_path(spark) is None:
        table.write(spark.createDataFrame([], TARGET_TABLE))
    return table


def prune_target_versions(spark: SparkSession, root: str, runs: int = 3, keep: int = 1) -> DataFrame:
    """Load the latest ``runs`` runs one by one into a lasting target, deleting outdated versions.

    After each load only the newest ``keep`` versions stay. Returns each version with the run that
    wrote it, whether it was deleted, and how many uid ranges it rewrote or kept.
    """
    feed, checks = read_table(spark, root, FEED), read_table(spark, root, CHECKS)
    last = latest_run(feed)
    staging_root, store = run_folders(spark, "prune_target_versions")
    rows, gone = [], set()
    for back in range(runs - 1, -1, -1):
        ds = last - dt.timedelta(days=back)
        load(spark, current_target(spark, root, store), feed_batches(feed, ds, ds), checks, start=ds, end=ds,
             staging_root=staging_root, target_store=store)
        for version in store.versions(spark)[-1:]:
            folders = store.folders(spark, version)
            own = sum(f.split("/")[-2] == max(x.split("/")[-2] for x in folders.values()) for f in folders.values())
            rows.append((version, ds, own, len(folders) - own))
        gone |= set(store.prune(spark, keep))
    return spark.createDataFrame([(*r, r[0] in gone) for r in dict.fromkeys(rows)],
                                 "version string, ds date, ranges_written int, ranges_kept int, deleted boolean")


def unloaded_articles(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The uids that the last run to see them set aside, with the reason and since when.

    A run sees a uid if its window holds a version of it. ``runs`` counts the set-asides since the last
    run that staged the uid.
    """
    feed = read_table(spark, root, FEED)
    report = backfill_report(spark, root, start, end, job="unloaded_articles")
    lo, hi = feed_run_range(feed)
    start, end = as_date(start) if start is not None else lo, as_date(end) if end is not None else hi
    if report.failed_ds is not None:
        end = report.failed_ds - dt.timedelta(days=1)
    aside = feed_rejected(feed, start, end).select(to_key("uid").alias("uid"), "ds", "reason")
    staged = report.staged.where(F.col("ds") <= F.lit(end)).groupBy("uid").agg(F.max("ds").alias("_staged"))
    open_ = (aside.join(staged, "uid", "left").where("_staged IS NULL OR ds > _staged")
             .groupBy("uid").agg(F.max_by("reason", "ds").alias("reason"), F.min("ds").alias("since"), F.count_distinct("ds").alias("runs")))
    held = report.target.select("uid", F.col("loaded_ds").alias("held_ds"))
    return open_.join(held, "uid", "left").select(
        "uid", F.when(F.col("held_ds").isNull(), "missing").otherwise("outdated").alias("state"), "reason", "since", "runs", "held_ds")


def target_quality(spark: SparkSession, root: str) -> DataFrame:
    """The column checks run against the current-state table itself.

    Batches are gated before they merge, so the target should pass too; running the same rules
    over it catches a table damaged outside the loader (a repeated or missing key, a lost date).
    """
    return checks_op.evaluate(read_target(spark, root), read_table(spark, root, CHECKS))
