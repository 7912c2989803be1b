"""The complete daily job with its extract half: search, fetch, archive, clean, check and merge."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briskload.operators.fetch import ATTEMPTS, call_service
from briskload.operators.fetch import fetch_batches as fetch_batches_op
from briskload.operators.window import as_date, feed_run_range
from briskload.plans.batches import archive_batches, archive_rejected
from briskload.plans.load import load
from briskload.plans.loads import current_target, target_folders
from briskload.plans.search import DEFAULT_TERM, capped_ids, id_batches, matching_ids
from briskload.schema import TARGET_COLUMNS
from briskload.sources.archive import RawArchive
from briskload.sources.store import new_folder
from briskload.sources.tables import CHECKS, FEED, read_table

log = logging.getLogger("briskload")


def search_batches(feed: DataFrame, start, end, term: str = DEFAULT_TERM) -> DataFrame:
    """The id batches of runs ``start`` to ``end``, every matching id included."""
    return id_batches(capped_ids(matching_ids(feed, start, end, term), cap=None))


def _range(feed: DataFrame, start, end):
    lo, hi = feed_run_range(feed)
    return (as_date(start) if start is not None else lo), (as_date(end) if end is not None else hi)


def fetch_batches(spark: SparkSession, root: str, fetch: Callable[[str, object], str], start=None, end=None,
                  term: str = DEFAULT_TERM, parallelism: int | None = None) -> DataFrame:
    """One response per id batch of every run, from parallel calls of ``fetch(ids, ds)``."""
    feed = read_table(spark, root, FEED)
    batches = search_batches(feed, *_range(feed, start, end), term)
    return fetch_batches_op(batches, fetch, parallelism or spark.sparkContext.defaultParallelism)


def fetch_load(spark: SparkSession, root: str, fetch: Callable[[str, object], str], start=None, end=None,
               term: str = DEFAULT_TERM, archive_path: str | None = None, target_path: str | None = None,
               parallelism: int | None = None, attempts: int = ATTEMPTS) -> DataFrame:
    """The target after every run from ``start`` to ``end`` searched, fetched, archived and merged.

    ``fetch(ids, ds)`` returns the lookup service's response to an id batch. The responses of a run
    are archived unchanged before anything reads them, and replace what ``archive_path`` held of it.
    If a call keeps failing, or a batch fails its gate, that run and all later ones aren't applied and
    the log names it. Versions that can't be loaded are written beside staging, with the reason.
    """
    feed = read_table(spark, root, FEED)
    start, end = _range(feed, start, end)
    archive = RawArchive(archive_path or new_folder(spark, "fetched"))
    answers = call_service(search_batches(feed, start, end, term), fetch,
                           parallelism or spark.sparkContext.defaultParallelism, attempts)
    written = archive.stage(answers, extra=["error"])
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    failed = (archive.staged(spark, written, extra=["error"]).where("error IS NOT NULL")
              .agg(F.min(F.struct("ds", "error")).alias("first")).first()["first"])
    if failed is not None:
        log.error("run %s and later ones aren't loaded: %s", failed["ds"], failed["error"])
        days = [d for d in days if d < failed["ds"]]
    archive.publish(spark, written, days)

    staging_root, store = target_folders(spark, "fetch_load", target_path)
    current = current_target(spark, root, store)
    if not days:
        return current.select(*TARGET_COLUMNS)
    fetched = archive.read(spark, days)
    report = load(spark, current, archive_batches(fetched), read_table(spark, root, CHECKS), start=days[0], end=days[-1],
                  staging_root=staging_root, target_store=store, stop_on_failure=False, rejected=archive_rejected(fetched))
    if report.failed_ds is not None:
        log.error("run %s failed its gate; it and later ones aren't loaded", report.failed_ds)
    return report.target.select(*TARGET_COLUMNS)
