"""Run dates and their two-day modification windows.

A daily run ``ds`` reads the records modified on the two days before it, ``ds - 2`` and
``ds - 1``. Runs are one day apart, so each modification day is read by two runs and a record
that reaches the first run late is still caught by the second.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Days a run looks back: it reads modification dates ds - WINDOW_DAYS to ds - 1.
WINDOW_DAYS = 2


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def filter_window(df: DataFrame, ds, date_col: str = "mdat") -> DataFrame:
    """Rows whose ``date_col`` lies in the window of run ``ds``, both days whole.

    The bounds are literals, so the range reaches the Parquet scan as pushed filters.
    """
    ds = as_date(ds)
    first = ds - _dt.timedelta(days=WINDOW_DAYS)
    last = ds - _dt.timedelta(days=1)
    c = F.col(date_col)
    return df.where((c >= F.lit(first)) & (c <= F.lit(last)))


def assign_runs(df: DataFrame, start=None, end=None, date_col: str = "mdat") -> DataFrame:
    """Pair each row with every run whose window holds its date, as column ``ds``.

    Each row belongs to runs ``date + 1`` to ``date + WINDOW_DAYS``. With ``start`` and ``end``
    only runs in that range are kept, and the matching date range is pushed to the scan first.
    """
    if start is not None and end is not None:
        start, end = as_date(start), as_date(end)
        c = F.col(date_col)
        df = df.where((c >= F.lit(start - _dt.timedelta(days=WINDOW_DAYS)))
                      & (c <= F.lit(end - _dt.timedelta(days=1))))
    runs = F.explode(F.sequence(F.date_add(F.col(date_col), 1),
                                F.date_add(F.col(date_col), WINDOW_DAYS)))
    out = df.withColumn("ds", runs)
    if start is not None:
        out = out.where(F.col("ds") >= F.lit(as_date(start)))
    if end is not None:
        out = out.where(F.col("ds") <= F.lit(as_date(end)))
    return out


def run_calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per run date from ``start`` to ``end`` inclusive, column ``ds``."""
    start, end = as_date(start), as_date(end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("ds"))


def feed_run_range(feed: DataFrame, date_col: str = "mdat") -> tuple[_dt.date, _dt.date]:
    """Every run whose window holds some row: first date + 1 to last date + WINDOW_DAYS."""
    row = feed.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the feed is empty; give the run dates explicitly")
    return (row["lo"] + _dt.timedelta(days=1), row["hi"] + _dt.timedelta(days=WINDOW_DAYS))


def latest_run(feed: DataFrame, date_col: str = "mdat") -> _dt.date:
    """The run that reads the two newest modification days of the feed."""
    return feed_run_range(feed, date_col)[1] - _dt.timedelta(days=WINDOW_DAYS - 1)


def window_bounds(runs: DataFrame, fmt: str = "yyyy/MM/dd") -> DataFrame:
    """Each run date with its window bounds as text: ``mindate`` and ``maxdate``."""
    return runs.select(
        "ds",
        F.date_format(F.date_sub("ds", WINDOW_DAYS), fmt).alias("mindate"),
        F.date_format(F.date_sub("ds", 1), fmt).alias("maxdate"),
    )


def day_start(ds: Column, days_after: int = 0) -> Column:
    """Midnight starting the day ``days_after`` days after ``ds``, as TIMESTAMP_NTZ."""
    return F.date_add(ds, days_after).cast("timestamp_ntz")
