"""Loads that stopped on a failed gate or a broken write go on correctly when started again."""

import json

import pytest
from pyspark.sql import functions as F

from briskload.plans.archive import archive_days
from briskload.plans.batches import archive_batches
from briskload.plans.loads import read_target
from briskload.sources.archive import RawArchive
from briskload.sources.store import VersionedTable, new_folder
from briskload.sources.tables import ARCHIVE, CHECKS, read_table
from briskload.streaming.archive_stream import ArchiveStreamLoad


def test_a_broken_write_can_be_repeated(spark):
    rows = spark.range(3)
    table = VersionedTable(new_folder(spark, "broken-write"), rows.schema)
    with pytest.raises(Exception, match="made up"):
        table.write(rows.select(F.when(F.col("id") < 9, F.raise_error(F.lit("made up"))).cast("bigint").alias("id")), label="7")
    assert not table.has(spark, "7")
    table.write(rows, label="7")
    assert table.has(spark, "7") and table.read(spark).count() == 3


def test_a_failed_day_stops_every_restart_until_it_is_replaced(spark, small):
    raw = read_table(spark, small, ARCHIVE)
    days = archive_days(raw)[:4]
    raw = raw.where(F.col("ds").isin(days)).cache()
    bad = days[1]
    # made up for the test: one id twice, once with leading zeros
    dates = {"pubdate": "2024 Mar 1", "epubdate": "2024 Mar 1", "sortpubdate": "2024/03/01 00:00"}
    body = json.dumps({"result": {uid: {"uid": uid} | dates for uid in ("7", "007")}})
    assert archive_batches(raw.limit(1).withColumn("body", F.lit(body))).count() == 2
    spoiled = raw.withColumn("body", F.when(F.col("ds") == bad, F.lit(body)).otherwise(F.col("body")))

    work = new_folder(spark, "failed-day")
    store = RawArchive(f"{work}/archive")
    job = ArchiveStreamLoad(spark, store.root, f"{work}/load", read_target(spark, small), read_table(spark, small, CHECKS))
    store.write(spark, spoiled, days)
    for _ in range(2):
        with pytest.raises(Exception, match=f"gate failed for archived run {bad}"):
            job.run(f"{work}/checkpoint")
        assert job.current().agg(F.max("loaded_ds")).first()[0] == days[0]
    store.write(spark, raw, [bad])
    loaded = job.run(f"{work}/checkpoint")

    plain = RawArchive(f"{work}/plain")
    plain.write(spark, raw, days)
    expected = ArchiveStreamLoad(spark, plain.root, f"{work}/plain-load", read_target(spark, small),
                                 read_table(spark, small, CHECKS)).run(f"{work}/plain-checkpoint")
    assert loaded.exceptAll(expected).isEmpty() and expected.exceptAll(loaded).isEmpty()
