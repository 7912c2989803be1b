"""A feed where one article holds a third of all rows still gives exact batches."""

import datetime as dt
import random

from briskload.plans.batches import feed_batches
from briskload.plans.feed import FEED_COLUMNS
from briskload.schema import RAW_RECORD


def test_hot_key_batches_match_brute_force(spark):
    rng = random.Random(7)
    start = dt.date(2024, 3, 1)
    rows, seq = [], 0
    for i in range(900):
        seq += 1
        uid = "30000001" if i % 3 == 0 else str(30000100 + rng.randrange(200))
        mdat = start + dt.timedelta(days=rng.randrange(10))
        # Made-up record versions; some have unreadable dates.
        pub = rng.choice(["2024 Mar 5", "2024 Spring", "2023", ""])
        rows.append({"seq": seq, "received_at": dt.datetime(2024, 3, 20), "mdat": mdat, "uid": uid,
                     "pubdate": pub, "epubdate": "2024 Feb 2", "sortpubdate": "2024/03/05 00:00",
                     "title": f"t{seq}"})
        if i % 50 == 0:
            rows.append(dict(rows[-1]))
    names = FEED_COLUMNS
    schema = "seq bigint, received_at timestamp_ntz, mdat date, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_RECORD.fields)
    feed = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
    first, last = dt.date(2024, 3, 2), dt.date(2024, 3, 12)
    got = {(r["ds"], r["uid"]): r["title"] for r in
           feed_batches(feed.repartition(7), first, last).collect()}
    expected = {}
    day = first
    while day <= last:
        window = [r for r in rows if day - dt.timedelta(days=2) <= r["mdat"] <= day - dt.timedelta(days=1)]
        latest = {}
        for r in window:
            if r["uid"] not in latest or r["seq"] > latest[r["uid"]]["seq"]:
                latest[r["uid"]] = r
        for uid, r in latest.items():
            if r["pubdate"] not in ("2024 Spring", ""):
                expected[(day, int(uid))] = r["title"]
        day += dt.timedelta(days=1)
    assert got == expected
