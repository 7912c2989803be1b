"""Jobs over the legacy daily flat exports: scans, typed reads, audits and a rebuild."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briskload.functions.nested import literal_to_list
from briskload.functions.text import to_key
from briskload.operators.window import as_date
from briskload.plans.batches import export_batches
from briskload.plans.load import load, run_folders, staging_table
from briskload.schema import ARRAY_FIELDS, RECORD_FIELDS, TARGET_COLUMNS, TARGET_TABLE
from briskload.sources.store import new_folder
from briskload.sources.tables import CHECKS, EXPORTS, read_table

log = logging.getLogger("briskload")


def _exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXPORTS)


def _days(exports: DataFrame, days) -> DataFrame:
    if days is None:
        return exports
    return exports.where(F.col("ds").isin([as_date(d) for d in days]))


def latest_export_day(exports: DataFrame):
    day = exports.agg(F.max("ds")).first()[0]
    if day is None:
        raise ValueError("there are no exports; give the day explicitly")
    return day


def read_days(spark: SparkSession, root: str, days=None) -> DataFrame:
    """The export rows of the chosen days (default all); the day filter reaches the scan."""
    return _days(_exports(spark, root), days)


def load_csv_staging(spark: SparkSession, root: str, ds=None) -> DataFrame:
    """Read a day's flat export with declared types and replace that day's staging with it."""
    exports = _exports(spark, root)
    ds = as_date(ds) if ds is not None else latest_export_day(exports)
    rows = export_batches(exports.where(F.col("ds") == F.lit(ds)))
    staging = staging_table(f"{new_folder(spark, 'export_staging')}/staging", ds)
    staging.write(rows)
    staged = staging.read(spark)
    log.info("staged %d rows of the export of %s", staged.count(), ds)
    return staged.select(*RECORD_FIELDS)


def batch_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each daily export, every row counted."""
    return _exports(spark, root).groupBy("ds").agg(F.count("*").alias("rows"))


def rows_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per trimmed uid over all exports: rows, days, first and last day."""
    e = _exports(spark, root).select(F.nullif(F.trim("uid"), F.lit("")).alias("uid"), "ds")
    return e.groupBy("uid").agg(
        F.count("*").alias("rows"), F.count_distinct("ds").alias("days"),
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))


def _keys(exports: DataFrame) -> DataFrame:
    return exports.select("ds", to_key("uid").alias("uid"))


def union_keys(spark: SparkSession, root: str, days=None) -> DataFrame:
    """The set union of integer uids over the chosen export days (default all)."""
    keys = _keys(_days(_exports(spark, root), days))
    return keys.where(F.col("uid").isNotNull()).select("uid").distinct()


def distinct_uid_audit(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Days present, rows and exact distinct integer uids over the chosen export days."""
    keys = _keys(_days(_exports(spark, root), days))
    return keys.agg(F.count_distinct("ds").alias("n_days"), F.count("*").alias("n_rows"),
                    F.count_distinct("uid").alias("distinct_uids"))


def preview(spark: SparkSession, root: str, ds=None, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a day's export by line number (ties by uid, then title)."""
    exports = _exports(spark, root)
    ds = as_date(ds) if ds is not None else latest_export_day(exports)
    day = exports.where(F.col("ds") == F.lit(ds)).select("ds", "line_no", "uid", "title")
    return day.orderBy("line_no", "uid", "title").limit(n)


def text_to_nested(spark: SparkSession, root: str) -> DataFrame:
    """The nine list columns of every export row read from their Python-literal text."""
    e = _exports(spark, root)
    return e.select("ds", "line_no", *[literal_to_list(c, c).alias(c) for c in ARRAY_FIELDS])


def rebuild_from_exports(spark: SparkSession, root: str, days=None):
    exports = _days(_exports(spark, root), days)
    bounds = exports.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).first()
    empty = spark.createDataFrame([], TARGET_TABLE)
    if bounds["lo"] is None:
        return None
    staging_root, store = run_folders(spark, "backfill_from_exports")
    return load(spark, empty, export_batches(exports), read_table(spark, root, CHECKS),
                start=bounds["lo"], end=bounds["hi"], staging_root=staging_root,
                target_store=store, stop_on_failure=False)


def backfill_from_exports(spark: SparkSession, root: str, days=None) -> DataFrame:
    """A current-state table rebuilt from the flat exports, the later day winning per uid."""
    report = rebuild_from_exports(spark, root, days)
    if report is None:
        return spark.createDataFrame([], TARGET_TABLE)
    if report.failed_ds is not None:
        log.error("rebuild stopped at export day %s", report.failed_ds)
    return report.target.select(*TARGET_COLUMNS)


def audit_vs_target(spark: SparkSession, root: str, days=None) -> DataFrame:
    """The distinct-uid audit of the chosen days beside a table rebuilt from them alone."""
    audit = distinct_uid_audit(spark, root, days).first()
    report = rebuild_from_exports(spark, root, days)
    if report is None:
        rows = 0
    elif report.failed_ds is not None:
        rows = None
    else:
        rows = report.target.count()
    agree = rows is not None and rows == audit["distinct_uids"]
    schema = "days bigint, distinct_uids bigint, target_rows bigint, agree boolean"
    return spark.createDataFrame([(audit["n_days"], audit["distinct_uids"], rows, agree)], schema)

