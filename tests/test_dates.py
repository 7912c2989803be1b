import datetime as dt

import pytest

from briskload.functions.dates import parse_date, with_dates

CASES = [
    ("2021 Jul 4", dt.datetime(2021, 7, 4)),
    ("2021 Jul", dt.datetime(2021, 7, 1)),
    ("2021", dt.datetime(2021, 1, 1)),
    ("2021/07/14 09:30", dt.datetime(2021, 7, 14, 9, 30)),
    ("2021/07/14", dt.datetime(2021, 7, 14)),
    ("  2021 jul 04 ", dt.datetime(2021, 7, 4)),
    ("2024 FEB 29", dt.datetime(2024, 2, 29)),
    ("", None),
    (None, None),
    ("2021 Spring", None),
    ("2021 Jul-Aug", None),
    ("2021 Mar 5-11", None),
    ("2021 Feb 30", None),
    ("1500 Jan 1", None),
    ("2263", None),
    ("2021 Sept 4", None),
    ("unknown", None),
    ("n.d.", None),
    ("2021/13/01", None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_parse_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    got = df.select(parse_date("d").alias("t")).first()["t"]
    assert got == expected


def test_two_step_parse_matches_single_expression(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "d string")
    two = with_dates(df, {"a": "d"}, unparsed={"u": "d"}, precision={"p": "d"})
    rows = two.select("d", "a", "u", "p", parse_date("d").alias("b")).collect()
    for r in rows:
        assert r["a"] == r["b"]
        blank = r["d"] is None or r["d"].strip() == ""
        assert r["u"] == (r["d"] if (not blank and r["a"] is None) else None)
        assert (r["p"] == "invalid") == (r["a"] is None)


def test_precision(spark):
    df = spark.createDataFrame([("2021 Jul 4",), ("2021 Jul",), ("2021",), ("2021/07/14 09:30",),
                                ("bad",)], "d string")
    got = [r["p"] for r in with_dates(df, {}, precision={"p": "d"}).select("p").collect()]
    assert got == ["day", "month", "year", "day", "invalid"]


def test_timestamps_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2021/03/14 02:30",)], "d string")
        assert df.select(parse_date("d")).first()[0] == dt.datetime(2021, 3, 14, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_key_conversion(spark):
    from briskload.functions.text import to_key

    df = spark.createDataFrame([("7",), ("007",), (" 12 ",), ("",), (None,)], "u string")
    assert [r[0] for r in df.select(to_key("u")).collect()] == [7, 7, 12, None, None]
    for bad in ["abc", "30000000000000000000", "-5", "1e3"]:
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "u string").select(to_key("u")).collect()


def test_blank_and_word(spark):
    from briskload.functions.text import blank_to_null, contains_word

    df = spark.createDataFrame(
        [("",), (" ",), ("NA",), ("COVID-19 in <i>Covid</i>",), ("post‑COVID",),
         ("postcovid",), ("Covid19",), (None,)], "t string")
    rows = df.select(blank_to_null("t").alias("b"), contains_word("t", "covid").alias("w")).collect()
    assert [r["b"] for r in rows] == [None, " ", "NA", "COVID-19 in <i>Covid</i>", "post‑COVID",
                                      "postcovid", "Covid19", None]
    assert [r["w"] for r in rows] == [False, False, False, True, True, False, False, False]
