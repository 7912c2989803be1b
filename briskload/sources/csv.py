"""Headed CSV exports of a clean batch, one folder per run date, and their typed read-back.

Lists are written as JSON text and dates as ``yyyy-MM-dd HH:mm:ss``. Quotes are doubled, values
are quoted when they hold a separator, quote or line break, and surrounding spaces are kept, so
commas, quotes, newlines, backslashes, padding and non-ASCII text survive the round trip. Empty
strings and NULLs both read back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briskload.functions.nested import json_to_list, list_to_json
from briskload.functions.text import blank_to_null
from briskload.schema import (
    ARRAY_FIELDS,
    FLAT_RECORD,
    KEY,
    OPTIONAL_DATES,
    RECORD_FIELDS,
    REQUIRED_DATES,
)
from briskload.sources.store import VersionedTable

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}
_STAMP = "yyyy-MM-dd HH:mm:ss"
_DATES = REQUIRED_DATES + OPTIONAL_DATES


def to_flat(df: DataFrame) -> DataFrame:
    """The 43 typed columns as text: lists as JSON, dates formatted, key in decimal."""
    cols = []
    for f in RECORD_FIELDS:
        if f in ARRAY_FIELDS:
            cols.append(list_to_json(f).alias(f))
        elif f in _DATES:
            cols.append(F.date_format(F.col(f), _STAMP).alias(f))
        else:
            cols.append(F.col(f).cast("string").alias(f))
    return df.select(*cols)


def from_flat(df: DataFrame) -> DataFrame:
    """Flat text columns back to the typed record."""
    cols = []
    for f in RECORD_FIELDS:
        c = blank_to_null(f)
        if f == KEY:
            cols.append(c.cast("bigint").alias(f))
        elif f in ARRAY_FIELDS:
            cols.append(json_to_list(c, f).alias(f))
        elif f in _DATES:
            cols.append(F.to_timestamp_ntz(c, F.lit(_STAMP)).alias(f))
        else:
            cols.append(c.alias(f))
    return df.select(*cols)


def day_table(root: str, ds) -> VersionedTable:
    """The CSV export of run ``ds``: a versioned folder, a rerun publishing a new version."""
    return VersionedTable(f"{root.rstrip('/')}/ds={ds}", FLAT_RECORD, fmt="csv",
                          options=CSV_OPTIONS)


def write_day(batch: DataFrame, root: str, ds) -> str:
    """Export a clean batch for run ``ds``; returns the folder written."""
    return day_table(root, ds).write(to_flat(batch))


def read_day(spark: SparkSession, root: str, ds) -> DataFrame:
    """The current export of run ``ds``, typed, with ``ds``."""
    flat = day_table(root, ds).read(spark)
    return from_flat(flat).withColumn("ds", F.lit(ds).cast("date"))
