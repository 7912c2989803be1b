"""Versioned tables on plain files, with atomic publication.

Plain Parquet has no transactions, and overwriting a path that the same plan reads destroys it.
A versioned table is therefore a folder of immutable versions, ``<path>/v=<version>``. Writing
a version never touches an older one; Spark's commit protocol writes ``_SUCCESS`` only once all
files are in place, and readers take the newest version that has it. Readers thus see the old or
the new content, never a mix, and a failed write leaves the current version in force. One writer
per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster file system (markers, manifests).

    It appears under its name only once it is whole, so a stream never lists it empty.
    """
    fs, p = _fs(spark, path)
    hidden = spark._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(hidden, p):
        raise FileExistsError(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write their tables to: the session's ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder; a cluster session must name a shared one,
    because a folder on one machine is invisible to the executors of another.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="briskload-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the work root."""
    return f"{work_root(spark)}/{name}/{new_version()}"


def new_version() -> str:
    """A version name that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A table published as immutable versions under one folder."""

    def __init__(self, path: str, schema: StructType, fmt: str = "parquet", options=None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.fmt = fmt
        self.options = dict(options or {})

    def versions(self, spark: SparkSession) -> list[str]:
        """Complete versions, oldest first."""
        names = [d for d in list_dirs(spark, self.path) if d.startswith("v=")]
        return [d[2:] for d in names if exists(spark, f"{self.path}/{d}/{_SUCCESS}")]

    def latest_path(self, spark: SparkSession) -> str | None:
        """The newest complete version, checking from the newest down."""
        names = [d for d in list_dirs(spark, self.path) if d.startswith("v=")]
        for name in reversed(names):
            if exists(spark, f"{self.path}/{name}/{_SUCCESS}"):
                return f"{self.path}/{name}"
        return None

    def has(self, spark: SparkSession, label: str) -> bool:
        """Whether a write with this label was completed."""
        return any(v.endswith(f"_{label}") for v in self.versions(spark))

    def write(self, df: DataFrame, label: str | None = None) -> str:
        """Publish ``df`` as a new version and return its folder.

        Each attempt has a folder of its own, so a write that broke off never blocks the next.
        """
        folder = f"{self.path}/v={new_version()}" + (f"_{label}" if label else "")
        writer = df.select(*self.schema.fieldNames()).write.mode("errorifexists")
        writer.options(**self.options).format(self.fmt).save(folder)
        return folder

    def rewrite(self, start: DataFrame, keys: DataFrame, change: Callable[[DataFrame], DataFrame],
                label: str | None = None) -> str:
        """Publish ``change(start)``; tables that keep unchanged parts need only look at ``keys``."""
        return self.write(change(start), label)

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest complete version; an empty table if none was published."""
        latest = self.latest_path(spark)
        if latest is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).options(**self.options).format(self.fmt).load(latest)
