"""Gate, upsert and multi-day load semantics on small made-up batches."""

import datetime as dt

import pytest

from briskload.operators.checks import GateFailed, evaluate
from briskload.operators.merge import upsert
from briskload.plans.batches import STAGED
from briskload.plans.load import load
from briskload.schema import RECORD_FIELDS, TARGET_TABLE
from briskload.sources.store import VersionedTable

CHECKS = [(1, "uid", "null_check", 0, 0.0), (2, "uid", "unique_check", 0, None),
          (3, "pubdate", "null_check", 0, 0.0), (4, "epubdate", "null_check", 0, 0.0),
          (5, "sortpubdate", "null_check", 0, 0.0)]
T = dt.datetime(2024, 1, 1)


def rows_df(spark, schema, rows):
    """Rows given as dicts; unnamed columns are NULL."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def rec(uid, title, **extra):
    d = {"uid": uid, "pubdate": T, "epubdate": T, "sortpubdate": T, "title": title}
    d.update(extra)
    return d


@pytest.fixture
def checks(spark):
    return spark.createDataFrame(
        CHECKS, "check_id long, column_name string, check_name string, equal_to long, tolerance double")


def test_null_and_unique_counts(spark, checks):
    df = rows_df(spark, STAGED, [rec(1, "a"), rec(1, "b"), rec(None, "c"), rec(None, "d"),
                                 rec(2, "e")])
    rep = {r["check_id"]: r for r in evaluate(df, checks).collect()}
    assert rep[1]["observed"] == 2 and rep[2]["observed"] == 1
    assert not rep[1]["gate_passed"]


def test_tolerance_is_a_fraction(spark):
    spec = spark.createDataFrame([(1, "title", "null_check", 10, 0.2)],
                                 "check_id long, column_name string, check_name string, equal_to long, tolerance double")
    df = rows_df(spark, STAGED, [rec(i, None) for i in range(12)])
    assert evaluate(df, spec).first()["passed"]
    df = rows_df(spark, STAGED, [rec(i, None) for i in range(13)])
    assert not evaluate(df, spec).first()["passed"]


def test_unknown_rule_fails(spark):
    spec = spark.createDataFrame([(1, "uid", "range_check", 0, None)],
                                 "check_id long, column_name string, check_name string, equal_to long, tolerance double")
    with pytest.raises(ValueError):
        evaluate(rows_df(spark, STAGED, [rec(1, "a")]), spec)


def test_upsert_replaces_whole_rows_and_keeps_target_only_rows(spark):
    target = rows_df(spark, TARGET_TABLE, [
        {**rec(1, "old one", source="J"), "loaded_ds": dt.date(2024, 1, 1)},
        {**rec(2, "stays"), "loaded_ds": dt.date(2024, 1, 1)}])
    staged = rows_df(spark, STAGED, [rec(1, None), rec(3, "new")]).select(*RECORD_FIELDS)
    out = {r["uid"]: r for r in upsert(target, staged, dt.date(2024, 3, 2)).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1]["title"] is None and out[1]["source"] is None
    assert out[1]["loaded_ds"] == dt.date(2024, 3, 2)
    assert out[2]["title"] == "stays" and out[2]["loaded_ds"] == dt.date(2024, 1, 1)
    twice = upsert(upsert(target, staged, dt.date(2024, 3, 2)), staged, dt.date(2024, 3, 2))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, out.values()))


def _days(spark, days):
    rows = []
    for ds, recs in days.items():
        rows += [{**r, "ds": ds} for r in recs]
    return rows_df(spark, STAGED, rows)


def test_multi_day_load_equals_day_by_day(spark, checks, tmp_path):
    d1, d2, d3 = dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 4)
    target = rows_df(spark, TARGET_TABLE, [{**rec(1, "t1"), "loaded_ds": dt.date(2024, 1, 1)},
                                           {**rec(9, "t9"), "loaded_ds": dt.date(2024, 1, 1)}])
    days = {d1: [rec(1, "a1"), rec(2, "a2")], d2: [rec(2, "b2"), rec(3, "b3")],
            d3: [rec(1, "c1")]}
    store = VersionedTable(str(tmp_path / "all"), TARGET_TABLE)
    rep = load(spark, target, _days(spark, days), checks, start=d1, end=d3,
               staging_root=str(tmp_path / "stage"), target_store=store)
    step = target
    for i, d in enumerate([d1, d2, d3]):
        s = VersionedTable(str(tmp_path / f"day{i}"), TARGET_TABLE)
        step = load(spark, step, _days(spark, {d: days[d]}), checks, start=d, end=d,
                    staging_root=str(tmp_path / f"stage{i}"), target_store=s).target
    assert sorted(map(tuple, rep.target.collect())) == sorted(map(tuple, step.collect()))
    counts = [(r["ds"], r["batch_rows"], r["before"], r["inserted"], r["updated"], r["after"])
              for r in rep.counts]
    assert counts == [(d1, 2, 2, 1, 1, 3), (d2, 2, 3, 1, 1, 4), (d3, 1, 4, 0, 1, 4)]


def test_failed_gate_leaves_target_and_stops_later_days(spark, checks, tmp_path):
    d1, d2, d3 = dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 4)
    target = rows_df(spark, TARGET_TABLE, [{**rec(1, "t1"), "loaded_ds": dt.date(2024, 1, 1)}])
    days = {d1: [rec(1, "a1")], d2: [rec(2, "b"), rec(2, "b again")], d3: [rec(3, "c")]}
    store = VersionedTable(str(tmp_path / "t"), TARGET_TABLE)
    with pytest.raises(GateFailed) as err:
        load(spark, target, _days(spark, {d2: days[d2]}), checks, start=d2, end=d2,
             staging_root=str(tmp_path / "s1"), target_store=store)
    assert err.value.ds == d2 and store.latest_path(spark) is None
    rep = load(spark, target, _days(spark, days), checks, start=d1, end=d3,
               staging_root=str(tmp_path / "s2"), target_store=store, stop_on_failure=False)
    assert rep.failed_ds == d2
    got = {r["uid"]: r["title"] for r in rep.target.collect()}
    assert got == {1: "a1"}
    assert [r["ds"] for r in rep.counts] == [d1]


def test_empty_batch_is_a_no_op(spark, checks, tmp_path):
    d = dt.date(2024, 3, 2)
    target = rows_df(spark, TARGET_TABLE, [{**rec(1, "t1"), "loaded_ds": dt.date(2024, 1, 1)}])
    store = VersionedTable(str(tmp_path / "t"), TARGET_TABLE)
    rep = load(spark, target, _days(spark, {}), checks, start=d, end=d,
               staging_root=str(tmp_path / "s"), target_store=store)
    assert rep.target.count() == 1 and store.latest_path(spark) is None
    assert rep.counts[0]["batch_rows"] == 0 and rep.counts[0]["after"] == 1


def test_lenient_spec_still_keeps_keys_unique(spark, tmp_path):
    lenient = spark.createDataFrame(
        [(1, "pubdate", "null_check", 0, 0.0)],
        "check_id long, column_name string, check_name string, equal_to long, tolerance double")
    d = dt.date(2024, 3, 2)
    target = rows_df(spark, TARGET_TABLE, [{**rec(1, "t1"), "loaded_ds": dt.date(2024, 1, 1)}])
    store = VersionedTable(str(tmp_path / "t"), TARGET_TABLE)
    rep = load(spark, target, _days(spark, {d: [rec(2, "a"), rec(2, "b")]}), lenient,
               start=d, end=d, staging_root=str(tmp_path / "s"), target_store=store)
    uids = [r["uid"] for r in rep.target.collect()]
    assert sorted(uids) == [1, 2]
