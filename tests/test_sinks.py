"""Round trips of the CSV export, the raw archive, list codecs and versioned tables."""

import ast
import datetime as dt
import json


from briskload.functions.nested import list_to_json, literal_to_list
from briskload.schema import ARRAY_TYPES, TARGET_RECORD
from briskload.sources import csv as csv_sink
from briskload.sources.archive import RawArchive
from briskload.sources.store import VersionedTable

# Made-up text with the characters a flat file has to carry.
ODD_TEXT = ['a, b', 'say "hi"', "two\nlines", "back\\slash", "  padded  ", "Café Ωmega — 東京",
            "", None, "NA"]


def record(i, title):
    r = {f.name: None for f in TARGET_RECORD}
    r.update(uid=i, pubdate=dt.datetime(2024, 3, 1), epubdate=dt.datetime(2024, 2, 29, 13, 5),
             sortpubdate=dt.datetime(2024, 3, 1), title=title, source=title,
             authors=[{"name": title, "authtype": "Author", "clusterid": None}] if title else [],
             lang=["eng"], references=[])
    return tuple(r[f.name] for f in TARGET_RECORD)


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([record(i, t) for i, t in enumerate(ODD_TEXT)], TARGET_RECORD)
    csv_sink.write_day(df, str(tmp_path), "2024-03-02")
    csv_sink.write_day(df.limit(2), str(tmp_path), "2024-03-02")
    csv_sink.write_day(df, str(tmp_path), "2024-03-02")
    back = {r["uid"]: r for r in csv_sink.read_day(spark, str(tmp_path), "2024-03-02").collect()}
    assert len(back) == len(ODD_TEXT)
    for i, t in enumerate(ODD_TEXT):
        expected = None if t == "" else t
        assert back[i]["title"] == expected
        assert back[i]["epubdate"] == dt.datetime(2024, 2, 29, 13, 5)
        assert back[i]["lang"] == ["eng"] and back[i]["references"] == []


def test_json_text_of_lists_reads_back(spark):
    df = spark.createDataFrame([record(1, "Ünïcode ‑ name"), record(2, None)], TARGET_RECORD)
    text = df.select("uid", list_to_json("authors").alias("a")).orderBy("uid").collect()
    assert text[0]["a"] == '[{"name":"Ünïcode ‑ name","authtype":"Author","clusterid":null}]'
    assert text[1]["a"] == "[]"


def test_python_literals_match_literal_eval(spark):
    # Made-up list literals in the forms a Python writer produces.
    samples = [
        "[{'name': 'Ka LO', 'authtype': 'Author', 'clusterid': ''}]",
        "[{'name': \"O'Fennel X\", 'authtype': 'Author', 'clusterid': ''}, {'name': 'B', 'authtype': 'Author', 'clusterid': '1'}]",
        "[{'name': 'It\\'s', 'authtype': 'Author'}]",
        "[]", "NA", "", "not a list", None,
    ]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(literal_to_list("t", "authors")).collect()]
    for text, value in zip(samples, got):
        try:
            expected = ast.literal_eval(text) if text else None
        except (ValueError, SyntaxError):
            expected = None
        if not isinstance(expected, list):
            expected = None
        if expected is None:
            assert value is None
        else:
            fields = ARRAY_TYPES["authors"].elementType.fieldNames()
            assert [r.asDict() for r in value] == [{f: e.get(f) for f in fields} for e in expected]
    articleids = spark.createDataFrame(
        [("[{'idtype': 'doi', 'idtypen': 3, 'value': '10.1/x'}]",)], "t string")
    assert articleids.select(literal_to_list("t", "articleids")).first()[0][0]["idtypen"] == 3


def test_archive_rerun_replaces_only_its_days(spark, tmp_path):
    rows = [(dt.date(2024, 3, 2), 0, dt.datetime(2024, 3, 2, 1, 2, 3, 456789), '{"result": {}}'),
            (dt.date(2024, 3, 3), 0, dt.datetime(2024, 3, 3), '{"result": {"x": "é \\u00e9"}}')]
    df = spark.createDataFrame(rows, "ds date, chunk_no long, fetched_at timestamp_ntz, body string")
    archive = RawArchive(str(tmp_path / "raw"))
    archive.write(spark, df, [dt.date(2024, 3, 2), dt.date(2024, 3, 3)])
    assert sorted(map(tuple, archive.read(spark).collect())) == sorted(rows)
    archive.write(spark, df.limit(0), [dt.date(2024, 3, 3)])
    assert [tuple(r) for r in archive.read(spark).collect()] == [rows[0]]


def test_versioned_table_reads_newest_complete_version(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"), TARGET_RECORD)
    assert table.read(spark).count() == 0
    table.write(spark.createDataFrame([record(1, "a")], TARGET_RECORD))
    table.write(spark.createDataFrame([record(2, "b"), record(3, "c")], TARGET_RECORD))
    assert sorted(r["uid"] for r in table.read(spark).collect()) == [2, 3]


def test_fetch_batches_calls_once_per_batch(spark):
    from briskload.operators.fetch import fetch_batches

    batches = spark.createDataFrame([(dt.date(2024, 3, 2), i, f"{i},{i + 1}") for i in range(5)],
                                    "ds date, batch_no int, ids string")
    out = fetch_batches(batches, lambda ids, ds: json.dumps({"result": {"uids": ids.split(",")}}), 3)
    got = {r["chunk_no"]: json.loads(r["body"])["result"]["uids"] for r in out.collect()}
    assert got == {i: [str(i), str(i + 1)] for i in range(5)}


def test_text_beside_a_literal_or_wide_escapes(spark):
    from briskload.functions.nested import literal_to_list

    # made-up literals
    texts = ["['a'] junk ['b']", "['a'], ['b']", r"['x\U0001f600y', '\\U0001f600']", "['a']", " [] ", "['a'", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(literal_to_list("t", "lang")).collect()] == [
        None, None, ["x\U0001f600y", r"\U0001f600"], ["a"], [], None, None]
