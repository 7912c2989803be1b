"""Day-partitioned stores with per-day replacement, and the raw response archive built on one.

A write of a set of days runs as one Spark job partitioned by ``ds`` into a fresh version
folder; afterwards a small marker per day, ``_published/<ds>_<version>.json``, names that day's
folder. The newest marker of a day is its current content, so a rerun replaces exactly the days
it wrote, an empty day included (its marker names a folder with no files), and readers never see
a half-written day. The markers double as the completion signal a stream can follow.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from briskload.operators.window import as_date
from briskload.sources.store import exists, new_version, write_text

LINE = StructType([
    StructField("chunk_no", LongType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("body", StringType()),
])
MARKER = StructType([
    StructField("ds", DateType()),
    StructField("version", StringType()),
    StructField("path", StringType()),
])
# Full microsecond precision for fetch times in the JSON lines.
_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_DAY = r"ds=([0-9]{4}-[0-9]{2}-[0-9]{2})"


class DayStore:
    """Rows of many days under ``root``, each day replaceable on its own."""

    def __init__(self, root: str, schema: StructType, fmt: str = "parquet", options=None):
        self.root = root.rstrip("/")
        self.markers = f"{self.root}/_published"
        self.schema = schema
        self.fmt = fmt
        self.options = dict(options or {})

    def write(self, spark: SparkSession, rows: DataFrame, days, version: str | None = None) -> str:
        """Make ``rows`` (with ``ds``) the content of ``days``; days without rows become empty.

        A write that broke off can be repeated with the same ``version``: each attempt has its own
        folder and markers.
        """
        days = sorted({as_date(d) for d in days})
        folder = self.stage(rows.where(F.col("ds").isin(days)) if days else rows.limit(0), version)
        self.publish(spark, folder, days)
        return folder.split("/")[-2]

    def stage(self, rows: DataFrame, version: str | None = None, extra: list[str] = ()) -> str:
        """Write rows of many days without making them anyone's content yet; returns their folder."""
        folder = f"{self.root}/_data/{version or new_version()}/{uuid.uuid4().hex[:8]}"
        (rows.select("ds", *self.schema.fieldNames(), *extra).write.partitionBy("ds")
         .options(**self.options).format(self.fmt).mode("errorifexists").save(folder))
        return folder

    def staged(self, spark: SparkSession, folder: str, extra: list[str] = ()) -> DataFrame:
        """The ``ds`` and extra text columns of staged rows."""
        schema = StructType([StructField(c, StringType()) for c in extra] + [StructField("ds", DateType())])
        return spark.read.schema(schema).options(**self.options).format(self.fmt).load(folder)

    def publish(self, spark: SparkSession, folder: str, days: list) -> None:
        """Make staged rows the content of ``days``."""
        version, attempt = folder.split("/")[-2:]
        for d in days:
            marker = {"ds": d.isoformat(), "version": version, "path": f"{folder}/ds={d}"}
            write_text(spark, f"{self.markers}/{d}_{version}_{attempt}.json", json.dumps(marker) + "\n")

    def current(self, spark: SparkSession) -> dict:
        """The folder holding each day's current content."""
        if not exists(spark, self.markers):
            return {}
        marks = spark.read.schema(MARKER).json(self.markers)
        # One marker per day and rewrite: a small table, collected to pick folders.
        latest = marks.groupBy("ds").agg(F.max_by("path", "version").alias("path")).collect()
        return {r["ds"]: r["path"] for r in latest}

    def read(self, spark: SparkSession, days=None) -> DataFrame:
        """The current rows of the chosen days (default all), with ``ds`` from the folder."""
        current = self.current(spark)
        wanted = current if days is None else {as_date(d) for d in days}
        paths = [current[d] for d in sorted(wanted) if d in current and exists(spark, current[d])]
        return self.read_folders(spark, paths)

    def read_folders(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        cols = ["ds", *self.schema.fieldNames()]
        if not paths:
            return spark.createDataFrame(
                [], StructType([StructField("ds", DateType())] + self.schema.fields))
        df = spark.read.schema(self.schema).options(**self.options).format(self.fmt).load(paths)
        ds = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), _DAY, 1))
        return df.withColumn("ds", ds).select(*cols)


class RawArchive(DayStore):
    """The raw lookup-response archive: one JSON line per response, bodies unchanged."""

    def __init__(self, root: str):
        super().__init__(root, LINE, fmt="json", options=_JSON)


def read_day_folders(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read archived day folders; ``ds`` comes from each file's ``ds=`` folder."""
    return RawArchive("unused").read_folders(spark, paths)
