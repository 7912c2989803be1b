"""Readers for the files an older, single-machine loader left behind.

That loader archived each run as one JSON file, ``<ds>.json``, holding an array of response
bodies encoded as strings, and exported each clean batch as ``<ds>.csv`` with lists written as
Python literals. These readers turn both into the tables the library works on, so a history kept
in that form can be backfilled. A day file is one JSON document and cannot be split, so each file
is read by one task; files are many and small enough for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briskload.schema import FLAT_RECORD

_DAY_FILE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.(json|csv)$"


def _ds_of_file() -> F.Column:
    return F.to_date(F.regexp_extract(F.col("_metadata.file_path"), _DAY_FILE, 1))


def read_legacy_archive(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Archived day files to ``(ds, chunk_no, fetched_at, body)``, bodies unchanged.

    The files carry no fetch time, so ``fetched_at`` is NULL; ``chunk_no`` is the body's
    position in its file, which is the order the responses arrived in.
    """
    files = spark.read.text(paths, wholetext=True).select("value", _ds_of_file().alias("ds"))
    bodies = files.select("ds", F.posexplode(F.from_json("value", "array<string>"))
                          .alias("chunk_no", "body"))
    return bodies.select("ds", F.col("chunk_no").cast("bigint"),
                         F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "body")


# CSV as the older loader wrote it: a header, quotes doubled, values spanning lines.
LEGACY_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "mode": "FAILFAST"}


def read_legacy_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Daily CSV exports to the flat-export layout ``(ds, line_no, 43 text columns)``.

    A multi-line CSV file is read whole by one task in file order, so a monotonically
    increasing id is unique within each day and rises in export order, which is all
    ``line_no`` promises. Empty cells read as ''.
    """
    df = (spark.read.schema(FLAT_RECORD).options(**LEGACY_CSV).option("emptyValue", "")
          .csv(paths).withColumn("ds", _ds_of_file()))
    df = df.fillna("", subset=FLAT_RECORD.fieldNames())
    numbered = df.withColumn("line_no", F.monotonically_increasing_id())
    return numbered.select("ds", "line_no", *FLAT_RECORD.fieldNames())
