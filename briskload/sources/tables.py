"""Readers for the tables a load works from, found by name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "record_feed"
ARCHIVE = "lookup_archive"
SNAPSHOT = "summary_snapshot"
EXPORTS = "flat_exports"
CHECKS = "column_checks"
FAULTY = "faulty_archive"  # responses of later runs, some of which can't be loaded
RERUNS = "archive_reruns"  # responses of runs that were fetched again


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
