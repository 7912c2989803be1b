"""The current-state table in uid ranges, of which a load rewrites only those it touches.

Data files lie in folders per range, as Spark's partitioned writes leave them. A version of the table
is a small list of the folder that holds each range; ranges a load didn't touch keep theirs. The list
is published last and at once, so readers see the old or the new table, and a failed write changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from briskload.schema import KEY, TARGET_TABLE
from briskload.sources.store import VersionedTable, delete_folder, list_dirs, new_version

RANGE = "uid_range"
# Ids in a range: articles of a few weeks, which is where most changes of a day fall.
RANGE_WIDTH = 100_000
_LIST = StructType([StructField(RANGE, LongType()), StructField("folder", StringType())])


class TargetTable(VersionedTable):
    """Versions of the target that share the files of unchanged uid ranges."""

    def __init__(self, path: str, width: int = RANGE_WIDTH):
        super().__init__(path, TARGET_TABLE)
        self.width = width
        self.lists = VersionedTable(path, _LIST)
        self._written: list[str] = []  # folders this object made, which it may delete again

    def _range(self) -> Column:
        return F.coalesce(F.floor(F.col(KEY) / self.width), F.lit(-1)).alias(RANGE)

    def folders(self, spark: SparkSession, version: str | None = None) -> dict[int, str]:
        """The folder of each range in a version (default the newest); one row per range."""
        path = f"{self.path}/v={version}" if version else self.latest_path(spark)
        if path is None:
            return {}
        return {r[RANGE]: r["folder"] for r in spark.read.schema(_LIST).parquet(path).collect()}

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], TARGET_TABLE)
        return spark.read.schema(TARGET_TABLE).parquet(*folders)

    def read(self, spark: SparkSession, version: str | None = None) -> DataFrame:
        """A version of the table (default the newest); an empty table if none was published."""
        return self._read(spark, list(self.folders(spark, version).values()))

    def _publish(self, df: DataFrame, kept: dict[int, str], label: str | None) -> str:
        spark = df.sparkSession
        folder = f"{self.path}/ranges/{new_version()}"
        df.select("*", self._range()).write.partitionBy(RANGE).parquet(folder)
        self._written.append(folder)
        fresh = {int(d.split("=")[1]): f"{folder}/{d}" for d in list_dirs(spark, folder) if d.startswith(f"{RANGE}=")}
        path = self.lists.write(spark.createDataFrame(list((kept | fresh).items()), _LIST).coalesce(1), label)
        self._written.append(path)
        return path

    def write(self, df: DataFrame, label: str | None = None) -> str:
        """Publish ``df`` as the whole table; its rows are dealt by range, so that files stay few."""
        df = df.select(*TARGET_TABLE.fieldNames())
        return self._publish(df.withColumn(RANGE, self._range()).hint("rebalance", RANGE).drop(RANGE), {}, label)

    def rewrite(self, start: DataFrame, keys: DataFrame, change: Callable[[DataFrame], DataFrame],
                label: str | None = None) -> str:
        """Publish the table with ``change`` applied to the ranges that hold ``keys``.

        Without a version yet, ``change`` applies to ``start``, and all of it is written.
        """
        spark = start.sparkSession
        folders = self.folders(spark)
        if not folders:
            return self.write(change(start), label)
        touched = {r[0] for r in keys.select(self._range()).distinct().collect()}  # as many as ranges at most
        old = self._read(spark, [folder for number, folder in folders.items() if number in touched])
        kept = {number: folder for number, folder in folders.items() if number not in touched}
        return self._publish(change(old).select(*TARGET_TABLE.fieldNames()), kept, label)

    def prune(self, spark: SparkSession, keep: int = 1, in_use: list[str] = ()) -> list[str]:
        """Delete old versions that this object wrote; returns their names.

        The newest ``keep`` versions stay, and those in ``in_use``, which somebody still reads, with
        every range folder that one of them lists. What other runs wrote stays as well.
        """
        versions = self.versions(spark)
        staying = set(versions[-max(keep, 1):]) | set(in_use)
        needed = {folder for v in staying for folder in self.folders(spark, v).values()}
        gone = [v for v in versions if v not in staying and f"{self.path}/v={v}" in self._written]
        # a version left by another run may still list any folder
        others = [v for v in versions if v not in staying and v not in gone]
        needed |= {folder for v in others for folder in self.folders(spark, v).values()}
        for version in gone:
            delete_folder(spark, f"{self.path}/v={version}")
        for folder in [f for f in self._written if f.startswith(f"{self.path}/ranges/")]:
            for part in list_dirs(spark, folder):
                if f"{folder}/{part}" not in needed:
                    delete_folder(spark, f"{folder}/{part}")
        return gone
