"""Targets in uid ranges: what a load touches, what a failed write leaves, and what pruning deletes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from briskload.operators.merge import upsert_rows
from briskload.schema import TARGET_TABLE
from briskload.sources.store import exists, new_folder
from briskload.sources.target import TargetTable


def _rows(spark, uids, title):
    # made-up articles with little but an id and a title
    fields = {"uid", "title", "loaded_ds"}
    return spark.createDataFrame([tuple({"uid": u, "title": title, "loaded_ds": dt.date(2024, 3, 1)}.get(f.name) if f.name in fields else None
                                        for f in TARGET_TABLE) for u in uids], TARGET_TABLE)


def _titles(df):
    return {r["uid"]: r["title"] for r in df.select("uid", "title").collect()}


def test_a_load_rewrites_only_the_ranges_it_touches(spark):
    table = TargetTable(new_folder(spark, "target-test"), width=10)
    start = _rows(spark, [1, 5, 12, 35], "old")
    table.write(start)
    before = table.folders(spark)
    batch = _rows(spark, [5, 7, 41], "new")
    table.rewrite(start, batch, lambda t: upsert_rows(t, batch, 3))
    after = table.folders(spark)
    assert set(before) == {0, 1, 3} and set(after) == {0, 1, 3, 4}
    assert {r for r in before if before[r] == after[r]} == {1, 3}
    assert _titles(table.read(spark)) == {1: "old", 5: "new", 7: "new", 12: "old", 35: "old", 41: "new"}

    broken = batch.withColumn("title", F.raise_error(F.lit("made up")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        table.rewrite(start, batch, lambda t: upsert_rows(t, broken, 3))
    assert table.folders(spark) == after


def test_pruning_spares_what_is_current_in_use_or_from_others(spark):
    path = new_folder(spark, "prune-test")
    TargetTable(path, width=10).write(_rows(spark, [1, 12], "earlier run"))
    table = TargetTable(path, width=10)
    earlier = table.versions(spark)
    for uid in (2, 3, 4):
        batch = _rows(spark, [uid], "own")
        table.rewrite(batch, batch, lambda t: upsert_rows(t, batch, 1))
    own = [v for v in table.versions(spark) if v not in earlier]
    reading = table.read(spark, own[0])
    assert table.prune(spark, in_use=[own[0]]) == [own[1]]
    assert table.versions(spark) == [*earlier, own[0], own[2]]
    assert set(_titles(reading)) == {1, 2, 12} and set(_titles(table.read(spark))) == {1, 2, 3, 4, 12}
    assert table.prune(spark, in_use=[own[0]]) == []
    assert all(exists(spark, f) for v in table.versions(spark) for f in table.folders(spark, v).values())
