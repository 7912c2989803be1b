"""Searching and fetching: ids numbered without a cap, calls that fail, and the runs they hold back."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from briskload.operators.fetch import fetch_batches
from briskload.plans import extract
from briskload.plans.search import capped_ids, matching_ids
from briskload.schema import TARGET_COLUMNS
from briskload.sources.tables import FEED, read_table


def test_ids_are_numbered_across_ranges(spark):
    days = [dt.date(2024, 3, 2), dt.date(2024, 3, 3)]
    rows = [(days[i % 2], i * 3_777) for i in range(60)]
    found = capped_ids(spark.createDataFrame(rows, "ds date, uid bigint"), cap=None).collect()
    want = {(ds, pos, uid) for ds in days for pos, uid in enumerate(sorted(u for d, u in rows if d == ds))}
    assert {tuple(r) for r in found} == want and len(found) == 60


def test_a_call_that_keeps_failing_fails_the_job(spark):
    batches = spark.createDataFrame([(dt.date(2024, 3, 2), 0, "1,2")], "ds date, batch_no int, ids string")

    def fetch(ids, ds):
        raise OSError("made-up outage")

    with pytest.raises(Exception, match="made-up outage"):
        fetch_batches(batches, fetch, 1, attempts=2, pause=0).collect()


def test_a_failing_run_holds_back_itself_and_later_ones(spark, small):
    feed = read_table(spark, small, FEED)
    start, end = dt.date(2024, 3, 8), dt.date(2024, 3, 20)
    days = sorted(r["ds"] for r in matching_ids(feed, start, end).select("ds").distinct().collect())
    bad = days[len(days) // 2]

    def fetch(ids, ds):
        if ds == bad:
            raise OSError("made-up outage")
        record = {"title": f"made up on {ds}", "pubdate": "2024 Mar 1", "epubdate": "2024 Mar 1", "sortpubdate": "2024/03/01 00:00"}
        return json.dumps({"result": {"uids": ids.split(","), **{i: {"uid": i} | record for i in ids.split(",")}}})

    found = extract.fetch_load(spark, small, fetch, start, end, attempts=1)
    assert found.columns == TARGET_COLUMNS
    loaded = found.where(F.col("loaded_ds") >= F.lit(start)).select("uid", "loaded_ds", "title").collect()
    last = {}
    for r in matching_ids(feed, start, bad - dt.timedelta(days=1)).collect():
        last[r["uid"]] = max(last.get(r["uid"], r["ds"]), r["ds"])
    assert last and {r["uid"]: r["loaded_ds"] for r in loaded} == last
    assert all(r["title"] == f"made up on {r['loaded_ds']}" for r in loaded)
