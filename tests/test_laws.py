"""Laws that tie the jobs together, checked on the test tables."""

import datetime as dt

from pyspark.sql import functions as F

from briskload.operators.window import assign_runs, filter_window
from briskload.plans import feed, loads
from briskload.plans.batches import feed_batches
from briskload.schema import TARGET_COLUMNS
from briskload.sources.tables import read_table


def test_staged_plus_quarantined_equals_distinct_uids(spark, small):
    table = read_table(spark, small, "record_feed")
    start, end = dt.date(2024, 3, 2), dt.date(2024, 4, 1)
    staged = {r["ds"]: r["n"] for r in feed_batches(table, start, end).groupBy("ds").agg(
        F.count("*").alias("n")).collect()}
    held = {r["ds"]: r["n"] for r in feed.quarantine_invalid(spark, small).groupBy("ds").agg(
        F.count("*").alias("n")).collect()}
    ids = {r["ds"]: r["n"] for r in assign_runs(table, start, end).groupBy("ds").agg(
        F.count_distinct("uid").alias("n")).collect()}
    for ds, n in ids.items():
        assert staged.get(ds, 0) + held.get(ds, 0) == n


def test_window_filter_equals_run_assignment(spark, small):
    table = read_table(spark, small, "record_feed").select("seq", "uid", "mdat")
    assigned = assign_runs(table)
    for ds in (dt.date(2024, 3, 2), dt.date(2024, 3, 15), dt.date(2024, 4, 1)):
        a = sorted(tuple(r) for r in filter_window(table, ds).distinct().collect())
        b = sorted(tuple(r) for r in assigned.where(F.col("ds") == F.lit(ds))
                   .select("seq", "uid", "mdat").distinct().collect())
        assert a == b


def test_rerunning_a_day_into_a_lasting_target_changes_nothing(spark, small, tmp_path):
    target = str(tmp_path / "summary")
    once = sorted(map(repr, loads.daily_load(spark, small, "2024-03-20", target_path=target)
                      .select(*TARGET_COLUMNS).collect()))
    twice = sorted(map(repr, loads.daily_load(spark, small, "2024-03-20", target_path=target)
                       .select(*TARGET_COLUMNS).collect()))
    assert once == twice
