"""Clean daily batches by route, for one run date or a range of runs in one plan.

Every builder returns the staged layout: ``ds``, the 43 typed record columns, and the texts of
srcdate and docdate that did not parse (kept beside the batch, outside the 43 columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from briskload.functions.dates import with_dates
from briskload.functions.nested import literal_to_list
from briskload.functions.text import blank_to_null, to_key
from briskload.operators.clean import conform_schema, drop_incomplete, keep_last, quarantine
from briskload.operators.envelope import envelope_entries, parse_entries
from briskload.operators.window import assign_runs
from briskload.schema import (
    ARRAY_FIELDS,
    OPTIONAL_DATES,
    RECORD_FIELDS,
    REQUIRED_DATES,
    TARGET_RECORD,
)

UNPARSED = [f"{c}_unparsed" for c in OPTIONAL_DATES]
# Date shapes of the legacy flat exports: yyyy-MM-dd, optionally with HH:mm:ss.
_FLAT_STAMP = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
STAGED = StructType([StructField("ds", DateType())] + TARGET_RECORD.fields
                    + [StructField(c, StringType()) for c in UNPARSED])

# Last versions that a run can't load, with the required dates that failed.
REJECTED = StructType([StructField("ds", DateType())] + [StructField(c, StringType()) for c in ["uid", "reason", *REQUIRED_DATES]])


def _with_unparsed(df: DataFrame) -> DataFrame:
    return with_dates(df, {}, unparsed={f"{c}_unparsed": c for c in OPTIONAL_DATES})


def typed_rows(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Raw rows with typed record columns, after the ``keep`` columns and the unparsed date texts.

    A uid that is no id becomes NULL, so that it fails its run's gate and not the whole job.
    """
    return conform_schema(_with_unparsed(rows), keep=[*keep, *UNPARSED], strict=False)


def stage_layout(last: DataFrame) -> DataFrame:
    """Last versions (ds + raw columns) to the staged layout, dropping invalid dates."""
    return drop_incomplete(typed_rows(last, ["ds"])).select(*STAGED.fieldNames())


def feed_last_versions(feed: DataFrame, start, end) -> DataFrame:
    """Per run in [start, end] and uid text, the feed row with the greatest seq."""
    return keep_last(assign_runs(feed, start, end), ["ds", "uid"], ["seq"])


def feed_batches(feed: DataFrame, start, end) -> DataFrame:
    """The feed route: window, last version per uid, valid dates, typed columns."""
    return stage_layout(feed_last_versions(feed, start, end))


def feed_rejected(feed: DataFrame, start, end) -> DataFrame:
    """The last versions that ``feed_batches`` drops for their dates, with the reason."""
    rows = assign_runs(feed.select("seq", "uid", "mdat", *REQUIRED_DATES), start, end)
    return quarantine(rows, ["ds", "uid"], ["seq"], keep=["ds"])


def archive_rejected(archive: DataFrame) -> DataFrame:
    """The last entries that ``archive_batches`` drops for their dates, with the reason."""
    return quarantine(archive_records(archive), ["ds", "uid"], ["chunk_no", "entry_pos"], keep=["ds"])


def archive_records(archive: DataFrame) -> DataFrame:
    """Every archived record entry: ds, chunk_no, entry_pos and the 43 raw fields."""
    keep = ["ds", "chunk_no", "entry_pos"]
    return parse_entries(envelope_entries(archive), keep)


def archive_batches(archive: DataFrame) -> DataFrame:
    """The archive route: per ds, the last entry per uid in arrival order, then cleaned."""
    last = keep_last(archive_records(archive), ["ds", "uid"], ["chunk_no", "entry_pos"])
    return stage_layout(last)


def export_rows(exports: DataFrame, with_unparsed: bool = False) -> DataFrame:
    """Legacy flat-export rows read with declared types, one row per input row.

    uid must be trimmed digits (else the job fails); pubdate, epubdate and sortpubdate are
    ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``; srcdate and docdate follow the date rules; the
    nine lists are read from Python literals; other text keeps its value, '' becoming NULL.
    """
    def stamp(c):
        # A cast to TIMESTAMP_NTZ reads the text without any time zone and gives NULL for
        # impossible dates; the pattern admits only the two shapes the old loader wrote.
        return F.expr(f"CASE WHEN trim(`{c}`) RLIKE '{_FLAT_STAMP}' "
                      f"THEN try_cast(trim(`{c}`) AS TIMESTAMP_NTZ) END")

    exports = with_dates(exports, {f"_ts_{c}": c for c in OPTIONAL_DATES},
                         unparsed={f"{c}_unparsed": c for c in OPTIONAL_DATES})
    cols = []
    for f in RECORD_FIELDS:
        if f == "uid":
            cols.append(to_key("uid", required=True).alias(f))
        elif f in REQUIRED_DATES:
            cols.append(stamp(f).alias(f))
        elif f in OPTIONAL_DATES:
            cols.append(F.col(f"_ts_{f}").alias(f))
        elif f in ARRAY_FIELDS:
            cols.append(literal_to_list(f, f).alias(f))
        else:
            cols.append(blank_to_null(f).alias(f))
    if with_unparsed:
        cols += [F.col(f"{c}_unparsed") for c in OPTIONAL_DATES]
    return exports.select("ds", "line_no", *cols)


def export_batches(exports: DataFrame) -> DataFrame:
    """The export route: each export day as a batch, repeated uids kept for the gate."""
    return export_rows(exports, with_unparsed=True).select(*STAGED.fieldNames())
