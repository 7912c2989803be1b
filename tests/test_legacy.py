"""Reading the older loader's day files, and creating an empty target."""

import ast
import csv
import datetime as dt
import json

from briskload.functions.nested import literal_to_list
from briskload.plans.batches import export_rows
from briskload.plans.loads import create_target
from briskload.schema import RECORD_FIELDS, TARGET_TABLE
from briskload.sources.legacy import read_legacy_archive, read_legacy_csv


def test_legacy_archive_day_files(spark, tmp_path):
    # Made-up responses; the day file is a JSON array of response texts.
    bodies = ['{"result": {"uids": ["1"], "1": {"uid": "1", "title": "Ωmega"}}}',
              '{"result": {"uids": []}}']
    (tmp_path / "2024-03-02.json").write_text(json.dumps(bodies))
    (tmp_path / "2024-03-03.json").write_text(json.dumps(bodies[:1]))
    got = sorted(tuple(r) for r in read_legacy_archive(
        spark, [str(tmp_path / "2024-03-02.json"), str(tmp_path / "2024-03-03.json")]).collect())
    assert got == [(dt.date(2024, 3, 2), 0, None, bodies[0]), (dt.date(2024, 3, 2), 1, None, bodies[1]),
                   (dt.date(2024, 3, 3), 0, None, bodies[0])]


def test_legacy_csv_reads_into_typed_rows(spark, tmp_path):
    # Made-up exported rows with a multi-line title, quotes and Python list literals.
    rows = []
    for i, title in enumerate(["plain", 'say "x", then\nmore', "  pad  "]):
        r = {f: "" for f in RECORD_FIELDS}
        r.update(uid=f"00{i + 1}", pubdate="2024-03-01", epubdate="2024-02-28",
                 sortpubdate="2024-03-01 00:00:00", title=title, publishername="NA",
                 authors="[{'name': \"O'Brien A\", 'authtype': 'Author', 'clusterid': ''}]",
                 lang="['eng']")
        rows.append(r)
    path = tmp_path / "2024-02-01.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.DictWriter(f, fieldnames=RECORD_FIELDS)
        w.writeheader()
        w.writerows(rows)
    flat = read_legacy_csv(spark, [str(path)])
    typed = export_rows(flat).orderBy("line_no").collect()
    assert [r["uid"] for r in typed] == [1, 2, 3]
    assert [r["title"] for r in typed] == ["plain", 'say "x", then\nmore', "  pad  "]
    assert typed[0]["publishername"] == "NA" and typed[0]["source"] is None
    assert typed[0]["authors"][0]["name"] == "O'Brien A" and typed[0]["lang"] == ["eng"]
    assert typed[0]["sortpubdate"] == dt.datetime(2024, 3, 1)
    assert {r["ds"] for r in typed} == {dt.date(2024, 2, 1)}


def test_create_target_is_empty_and_typed(spark, tmp_path):
    table = create_target(spark, str(tmp_path / "summary"))
    df = table.read(spark)
    assert df.count() == 0 and df.schema == TARGET_TABLE
    create_target(spark, str(tmp_path / "summary"))
    assert len(table.versions(spark)) == 1


def test_hex_escapes_of_list_literals(spark):
    texts = [r"['a\xa0b', 'c\xe9\xe8']", r"['a\\xa0b']"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[0] for r in rows.orderBy("i").select(literal_to_list("t", "lang")).collect()]
    assert found == [ast.literal_eval(t) for t in texts]
