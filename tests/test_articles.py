"""Histories and restored targets against plain versions and their laws."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from briskload.operators.clean import conform_schema, drop_incomplete
from briskload.plans import articles, exports, repair, standing
from briskload.schema import RECORD_FIELDS, TARGET_COLUMNS
from briskload.sources.tables import FEED, read_table


def test_history_equals_plain_version(spark, small):
    feed = read_table(spark, small, FEED)
    versions = drop_incomplete(conform_schema(feed, keep=["seq", "received_at"])).collect()
    by_uid = defaultdict(dict)
    for v in versions:
        by_uid[v["uid"]][v["seq"]] = v
    want = []
    for uid, own in by_uid.items():
        opened = []
        for _, v in sorted(own.items()):
            content = tuple(v[f] for f in RECORD_FIELDS)
            if not opened or opened[-1][0] != content:
                opened.append((content, v["received_at"]))
        ends = [start for _, start in opened[1:]] + [None]
        want += [(uid, i + 1, start, end, repr(content)) for i, ((content, start), end) in enumerate(zip(opened, ends, strict=True))]
    found = articles.article_history(spark, small)
    rows = [(r["uid"], r["version_no"], r["valid_from"], r["valid_to"], repr(tuple(r[f] for f in RECORD_FIELDS))) for r in found.collect()]
    key = lambda r: r[:2]
    assert sorted(rows, key=key) == sorted(want, key=key)


def test_target_restored_without_responses_equals_the_exports(spark, small, tmp_path):
    for name in ("flat_exports", "lookup_archive", "column_checks"):
        table = read_table(spark, small, name)
        (table.limit(0) if name == "lookup_archive" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    found, want = (df.select(*TARGET_COLUMNS) for df in (repair.restore_target(spark, str(tmp_path)), exports.backfill_from_exports(spark, small)))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, want.collect()))


def test_restored_target_holds_every_exported_uid(spark, small):
    found = repair.restore_target(spark, small)
    missing = exports.union_keys(spark, small).join(found, "uid", "left_anti")
    assert missing.isEmpty() and found.groupBy("uid").count().where(F.col("count") > 1).isEmpty()


def _standing(lists):
    """Articles and score per author, by following the reader many steps."""
    lists = [sorted({n for n in names or [] if n}) for names in lists]
    own = Counter(n for names in lists for n in names)
    score = dict.fromkeys(own, 1 / max(len(own), 1))
    for _ in range(200):
        moved = dict.fromkeys(own, 0.15 / max(len(own), 1))
        for names in lists:
            for n in names:
                moved[n] += 0.85 * sum(score[m] / own[m] for m in names) / len(names)
        score = moved
    return {n: (own[n], score[n]) for n in own}


def test_standing_equals_the_long_run(spark):
    rng = random.Random(3)
    lists = [[f"a{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.randrange(1, 9))] for _ in range(300)]
    lists += [["alone"], ["alone"], [], None, ["", None, " a1"], ["a1", "a1", "a2"]]
    table = spark.createDataFrame([([{"name": n} for n in names] if names is not None else None,) for names in lists], "authors array<struct<name:string>>")
    found, want = {r["name"]: r for r in standing.rank_authors(table).collect()}, _standing(lists)
    assert {n: r["articles"] for n, r in found.items()} == {n: own for n, (own, _) in want.items()}
    assert all(abs(found[n]["score"] / score - 1) < 0.001 for n, (_, score) in want.items())
    assert abs(sum(r["score"] for r in found.values()) - 1) < 1e-9
    assert standing.rank_authors(table.limit(0)).isEmpty()
