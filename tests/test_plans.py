"""The physical plans keep the properties large runs depend on."""

import datetime as dt

from briskload.operators.merge import upsert
from briskload.plans import exports
from briskload.plans.batches import archive_batches, feed_batches
from briskload.plans.loads import read_target
from briskload.plans.search import capped_ids, matching_ids
from briskload.schema import RECORD_FIELDS
from briskload.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_batches_push_the_window_and_limit_before_the_shuffle(spark, small):
    feed = read_table(spark, small, "record_feed")
    p = plan(feed_batches(feed, dt.date(2024, 3, 2), dt.date(2024, 3, 9)))
    assert "GreaterThanOrEqual(mdat,2024-02-29)" in p and "LessThanOrEqual(mdat,2024-03-08)" in p
    assert "row_number(), 1, Partial" in p
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_cap_limits_each_run_before_the_shuffle(spark, small):
    feed = read_table(spark, small, "record_feed")
    p = plan(capped_ids(matching_ids(feed, dt.date(2024, 3, 2), dt.date(2024, 4, 1)), 10000))
    assert "row_number(), 10000, Partial" in p


def test_small_batches_are_broadcast_into_the_upsert(spark, small):
    feed = read_table(spark, small, "record_feed")
    staged = feed_batches(feed, dt.date(2024, 3, 10), dt.date(2024, 3, 10)).select(*RECORD_FIELDS)
    p = plan(upsert(read_target(spark, small), staged, dt.date(2024, 3, 10), rows=100))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_archive_batches_run_no_python(spark, small):
    archive = read_table(spark, small, "lookup_archive")
    p = plan(archive_batches(archive))
    assert "Python" not in p


def test_day_sets_reach_the_scan(spark, small):
    p = plan(exports.read_days(spark, small, ["2024-02-03", "2024-02-04"]))
    assert "PushedFilters: [In(ds, [2024-02-03,2024-02-04])]" in p
