"""Export jobs against plain-Python versions over the whole test tables."""

import ast
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from briskload.plans import exports
from briskload.schema import ARRAY_FIELDS, ARRAY_TYPES, RECORD_FIELDS


def _literal(text, name):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError):
        return None
    if not isinstance(value, list):
        return None
    el = ARRAY_TYPES[name].elementType
    if hasattr(el, "fields"):
        if not all(isinstance(v, dict) for v in value):
            return None
        return [tuple(None if v.get(f.name) is None else v.get(f.name) for f in el.fields)
                for v in value]
    return value


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_text_to_nested_matches_literal_eval(spark, tables):
    small = tables
    raw = {(r["ds"], r["line_no"]): r for r in _rows(os.path.join(small, "flat_exports.parquet"))}
    got = exports.text_to_nested(spark, small).collect()
    assert len(got) == len(raw)
    for r in got:
        src = raw[(r["ds"], r["line_no"])]
        for name in ARRAY_FIELDS:
            expected = _literal(src[name], name)
            value = r[name]
            if value is not None and hasattr(ARRAY_TYPES[name].elementType, "fields"):
                value = [tuple(x) for x in value]
            assert value == expected, (name, src[name])


def _stamp(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text.strip(), fmt)
        except (ValueError, AttributeError):
            pass
    return None


def test_backfill_from_exports_matches_replay(spark, tables):
    small = tables
    rows = _rows(os.path.join(small, "flat_exports.parquet"))
    by_day = {}
    for r in rows:
        by_day.setdefault(r["ds"], []).append(r)
    table = {}
    for ds in sorted(by_day):
        day = by_day[ds]
        uids = [int(r["uid"].strip()) if r["uid"] and r["uid"].strip() else None for r in day]
        ok = (None not in uids and len(set(uids)) == len(uids)
              and all(_stamp(r[c]) for r in day for c in ("pubdate", "epubdate", "sortpubdate")))
        if not ok:
            break
        for uid, r in zip(uids, day):
            table[uid] = (r["title"] or None, r["nlmuniqueid"] or None, _stamp(r["pubdate"]), ds)
    got = {r["uid"]: (r["title"], r["nlmuniqueid"], r["pubdate"], r["loaded_ds"])
           for r in exports.backfill_from_exports(spark, small).collect()}
    assert got == table


def test_load_csv_staging_keeps_text_and_types(spark, tables):
    small = tables
    rows = [r for r in _rows(os.path.join(small, "flat_exports.parquet"))]
    last = max(r["ds"] for r in rows)
    day = [r for r in rows if r["ds"] == last]
    got = exports.load_csv_staging(spark, small).collect()
    assert len(got) == len(day)
    expected = sorted((int(r["uid"].strip()), r["title"] or None, r["publishername"] or None,
                       _stamp(r["epubdate"])) for r in day)
    assert sorted((r["uid"], r["title"], r["publishername"], r["epubdate"]) for r in got) == expected
    assert [f for f in got[0].asDict()] == RECORD_FIELDS
