import json

import pytest

from briskload.operators.envelope import envelope_entries, envelope_index, parse_entries

# All responses here are made up for the tests.


def _responses(spark, *bodies):
    return spark.createDataFrame([("2024-03-02", i, None, b) for i, b in enumerate(bodies)],
                                 "ds string, chunk_no long, fetched_at timestamp_ntz, body string")


def test_repeated_members_stay_in_order(spark):
    body = ('{"header": {"v": 1}, "result": {"uids": ["9", "2", "9"], '
            '"9": {"uid": "9", "title": "a"}, "2": {"uid": "2"}, "9": {"uid": "9", "title": "b"}}}')
    rows = envelope_entries(_responses(spark, body, body + " \n")).orderBy("chunk_no", "entry_pos").collect()
    assert [r["entry_key"] for r in rows] == ["9", "2", "9"] * 2
    assert [json.loads(r["entry_json"]).get("title") for r in rows] == ["a", None, "b"] * 2
    index = envelope_index(_responses(spark, body, '{"result": {"1": {"uid": "01"}}}')).orderBy("chunk_no").collect()
    assert [(r["listed_uids"], r["entry_uids"]) for r in index] == [(["9", "2", "9"], ["9", "2", "9"]), (None, ["01"])]


def test_escaped_text_is_kept(spark):
    body = '{"result": {"1": {"uid": "1", "title": "Caf\\u00e9 \\"x\\" \\\\"}, "uids": ["1"]}}'
    record = parse_entries(envelope_entries(_responses(spark, body)), ["chunk_no"]).first()
    assert record["title"] == 'Café "x" \\'


@pytest.mark.parametrize("body", [
    None,
    "",
    "not json",
    '{"header": {}}',
    '{"result": []}',
    '{"result": null}',
    '{"result": {"1": {"uid": "1"}}',
    '{"result": {"1": {"uid": "1"}}} trailing',
    '{"result": {"1": {"uid": "1"}}} {"more": 1}',
    '{"result": {"1": {"uid": "1"}}, "x": oops}',
    "[1, 2]",
])
def test_bad_bodies_fail_the_job(spark, body):
    with pytest.raises(Exception, match="not a JSON object with a result object"):
        envelope_entries(_responses(spark, body)).collect()


def test_no_python_runs(spark):
    plan = envelope_entries(_responses(spark, "{}"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_entries_on_spark(spark):
    # Made-up responses for the test.
    bodies = [
        ("2024-03-02", 0, '{"result": {"uids": ["5", "5"], "5": {"uid": "5", "pubdate": "2024", '
                          '"extra": 1}, "5": {"uid": "5", "error": "gone"}}}'),
        ("2024-03-02", 1, '{"result": {"uids": [], "7": {"uid": "007", "references": [{"a": 1}], '
                          '"lang": ["eng"]}}}'),
    ]
    df = spark.createDataFrame(bodies, "ds string, chunk_no long, body string")
    entries = envelope_entries(df).orderBy("chunk_no", "entry_pos").collect()
    assert [(r["chunk_no"], r["entry_pos"], r["entry_key"]) for r in entries] == [
        (0, 0, "5"), (0, 1, "5"), (1, 0, "7")]
    recs = parse_entries(envelope_entries(df), ["chunk_no", "entry_pos"]).orderBy(
        "chunk_no", "entry_pos").collect()
    assert recs[0]["pubdate"] == "2024" and recs[1]["pubdate"] is None
    assert recs[2]["uid"] == "007"
    assert recs[2]["references"] == ['{"a":1}']
    assert recs[2]["lang"] == ["eng"]
