"""Laws of the load, checked on generated batches and on the test tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from briskload.operators.merge import latest_per_key, upsert, upsert_rows
from briskload.plans import feed, loads
from briskload.plans.batches import STAGED
from briskload.schema import RECORD_FIELDS, TARGET_TABLE

T = dt.datetime(2024, 1, 1)
DAYS = [dt.date(2024, 3, 2) + dt.timedelta(days=i) for i in range(4)]


def frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def rec(uid, title, **more):
    d = {"uid": uid, "pubdate": T, "epubdate": T, "sortpubdate": T, "title": title}
    d.update(more)
    return d


keys = st.integers(min_value=1, max_value=12)
titles = st.one_of(st.none(), st.text(max_size=6))
targets = st.dictionaries(keys, titles, max_size=8)
batches = st.lists(st.dictionaries(keys, titles, max_size=6), min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start=targets, days=batches)
def test_merging_many_days_equals_day_by_day(spark, start, days):
    target = frame(spark, TARGET_TABLE, [{**rec(k, t), "loaded_ds": dt.date(2024, 1, 1)}
                                         for k, t in start.items()])
    step = target
    staged_rows = []
    for ds, batch in zip(DAYS, days):
        staged = frame(spark, STAGED, [rec(k, t) for k, t in batch.items()]).select(*RECORD_FIELDS)
        step = upsert(step, staged, ds)
        staged_rows += [{**rec(k, t), "ds": ds} for k, t in batch.items()]
    together = upsert_rows(target, latest_per_key(frame(spark, STAGED, staged_rows)))
    a = sorted(map(tuple, step.collect()))
    assert a == sorted(map(tuple, together.collect()))
    uids = [r[0] for r in a]
    assert len(uids) == len(set(uids))
    assert set(uids) == set(start) | {k for b in days for k in b}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start=targets, batch=st.dictionaries(keys, titles, max_size=6))
def test_upsert_is_idempotent(spark, start, batch):
    target = frame(spark, TARGET_TABLE, [{**rec(k, t), "loaded_ds": dt.date(2024, 1, 1)}
                                         for k, t in start.items()])
    staged = frame(spark, STAGED, [rec(k, t) for k, t in batch.items()]).select(*RECORD_FIELDS)
    once = upsert(target, staged, DAYS[0])
    twice = upsert(once, staged, DAYS[0])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_counts_reconcile(spark, small):
    rows = loads.reconcile_counts(spark, small).orderBy("ds").collect()
    for prev, cur in zip(rows, rows[1:]):
        assert cur["before"] == prev["after"]
    for r in rows:
        assert r["after"] == r["before"] + r["inserted"]
        assert r["inserted"] + r["updated"] == r["batch_rows"]
    assert rows[-1]["after"] == loads.backfill(spark, small).count()


def test_results_do_not_depend_on_partitioning(spark, small):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(repr, loads.backfill(spark, small).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(repr, loads.backfill(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_split_backfill_equals_one_backfill(spark, small):
    whole = sorted(map(repr, loads.backfill(spark, small, "2024-03-02", "2024-04-01").collect()))
    first = loads.backfill(spark, small, "2024-03-02", "2024-03-15")
    # The second half starts from the first half's result.
    from briskload.plans.batches import feed_batches
    from briskload.plans.load import load, run_folders
    from briskload.sources.tables import read_table
    staging_root, store = run_folders(spark, "split-test")
    second = load(spark, first, feed_batches(read_table(spark, small, "record_feed"),
                                             dt.date(2024, 3, 16), dt.date(2024, 4, 1)),
                  read_table(spark, small, "column_checks"), start=dt.date(2024, 3, 16),
                  end=dt.date(2024, 4, 1), staging_root=staging_root, target_store=store).target
    assert sorted(map(repr, second.collect())) == whole


def test_sketch_within_five_percent(spark, data_dir):
    import os

    sf = os.path.join(data_dir, "sf0.01")
    est = {r["ds"]: r["estimate"] for r in feed.approx_distinct_uids(spark, sf).collect()}
    feed_df = spark.read.parquet(os.path.join(sf, "record_feed.parquet"))
    exact_all = feed_df.select("uid").distinct().count()
    assert abs(est[None] - exact_all) <= 0.05 * exact_all
    exact = {r["ds"]: r["n"] for r in feed.dedup_counts(spark, sf).selectExpr(
        "ds", "after_dedup as n").collect()}
    for ds, n in exact.items():
        assert (est[ds] == 0) if n == 0 else abs(est[ds] - n) <= 0.05 * n
