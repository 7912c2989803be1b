"""Clusters, toxicity scores and phrases, on small tables the tests make up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from briskload.llm import clusters, phrases, toxicity


def _plain_clusters(rows, k, rounds):
    """Every round compares every vector with every centroid, in Python numbers."""
    kept = [(key, [int(np.floor(1024 * float(x))) for x in v]) for key, v in rows
            if v is not None and len(v) == 3 and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for i in set(own):
            members = [v for (_, v), o in zip(kept, own) if o == i]
            centroids[i] = [sum(c) // len(members) for c in zip(*members)]
    return sorted((key, nearest(v)[1], nearest(v)[0], tuple(centroids[nearest(v)[1]])) for key, v in kept)


@pytest.mark.parametrize("scale", [1.0, 2e4])
def test_clusters_equal_full_comparison(spark, scale):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 3)) * 3
    rows = [(i, [float(x) * scale for x in middles[i % 6] + rng.normal(size=3)]) for i in range(400)]
    rows += [(7, rows[7][1]), (900, None), (901, []), (902, [1.0, None, 2.0]), (903, [float("nan")] * 3), (904, [1.0, 2.0]),
             (905, [float("inf"), 0.0, 0.0]), *((910 + i, [0.5, 0.5, 0.5]) for i in range(30))]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5)
    found = clusters.cluster_vectors(df, dims=3, k=6, rounds=10).collect()
    want = _plain_clusters(rows, 6, 10)
    assert sorted((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in found) == want
    assert {r.inertia for r in found} == {sum(w[2] for w in want)}
    for i in range(6):
        assert {r.cluster_inertia for r in found if r.cluster == i} <= {sum(w[2] for w in want if w[1] == i)}


def test_clusters_of_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>, cluster string"
    assert clusters.cluster_vectors(spark.createDataFrame([], schema), dims=2).collect() == []
    few = spark.createDataFrame([(1, [0.0, 1.0], "x"), (2, [1.0, 0.0], "y")], schema)
    assert {(r.vec_id, r.distance) for r in clusters.cluster_vectors(few, dims=2).collect()} == {(1, 0), (2, 0)}


def test_bounds_hold_while_centroids_move():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2000, 2000, size=(500, 4))
    moves = [rng.integers(-2000, 2000, size=(7, 4))]
    for _ in range(8):
        moves.append(moves[-1] + rng.integers(-150, 150, size=(7, 4)))
    for step in range(len(moves)):
        start = clusters.Bounds(vectors, np.full(500, -1, dtype=np.int32), np.zeros(500), np.zeros(500))
        found = start.follow(moves[: step + 1])
        real = np.sqrt(clusters.squared_distances(vectors, moves[step]).astype(float))
        assert (found.cluster == real.argmin(axis=1)).all()
        assert (real.min(axis=1) <= found.upper + 1e-6).all()
        assert (np.partition(real, 1, axis=1)[:, 1] >= found.lower - 1e-6).all()


def test_toxicity_finds_held_out_texts(spark):
    # Made-up words; "grumf" and "snarl" stand for insults.
    rng = random.Random(4)
    usual = [f"w{i}x" for i in range(60)]
    usual = [w.translate(str.maketrans("0123456789", "abcdefghij")) for w in usual]
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 10 == 0
        words = rng.choices(usual, k=30) + ([rng.choice(["Grumf!", "snarl"])] if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        if i % 3 == 0 or toxic:
            labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = ~toxicity.held_out()
    model = toxicity.learn_toxicity(docs.where(known), spark.createDataFrame(labels, "doc_id bigint, toxic int").where(known), prior=0.1)
    found = toxicity.score_toxicity(docs, model).where(toxicity.held_out()).collect()
    assert len(found) > 200
    assert all(r.predicted == int(r.doc_id % 10 == 0) and 0 <= r.score <= 1 for r in found)


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (None, "", "b"), (1, "x " * 50_000, "c")], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id bigint, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert len(found) == 3 and all(0 <= r.score <= 1 for r in found)
    empty = docs.limit(0)
    assert toxicity.score_toxicity(empty, toxicity.learn_toxicity(empty, labels.limit(0))).collect() == []


def _plain_collocations(rows, least, top):
    """Counts every phrase of every text in one table."""
    f, n = Counter(), Counter()
    for _, text, lang in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            f.update((lang or "und", *w[i : i + m]) for m in range(1, 6) for i in range(len(w) - m + 1))
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    out = []
    for (lang, *w), a in often.items():
        if any(q[0] == lang and len(q) > len(w) + 1 and b >= a and any(list(q[i : i + len(w)]) == w for i in range(1, len(q) - len(w) + 1))
               for q, b in often.items()):
            continue
        cut = min((1000 * a * n[lang] // (f[(lang, *w[:k])] * f[(lang, *w[k:])]), k) for k in range(1, len(w)))
        k = cut[1]
        out.append((lang, " ".join(w), a, f[(lang, *w[:k])], f[(lang, *w[k:])], n[lang], cut[0]))
    ranked = []
    for lang in {r[0] for r in out}:
        own = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:top]
        ranked += [(lang, i + 1, *r[1:]) for i, r in enumerate(own)]
    return sorted(ranked)


@pytest.mark.parametrize("sample", [1, 3, 1000])
def test_collocations_equal_plain_counts(spark, sample):
    rng = random.Random(8)
    words = ["of", "The", "the", "new", "york", "élan", "Ångström", "x-ray", "a", "b.c", "stock\texchange", "日本", "w" * 80]
    fixed = ["new york stock exchange", "state of the art", "Of the  new york", "a a a a a a"]
    rows = []
    for i in range(120):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(40))]
        rows.append((i, "".join(p + rng.choice([" ", " ", " ", ", ", "\n", "! "]) for p in parts), rng.choice(["en", "en", "fr", None])))
    rows += [(500, None, "en"), (501, "", None), (502, " .,; ", "xx"), (None, "new york", "en"), (0, *rows[0][1:])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, lang string, n int").repartition(3)
    found = phrases.collocations(df, least=8, top=25, sample=sample).collect()
    assert sorted(tuple(r) for r in found) == _plain_collocations(rows, 8, 25)


def test_each_frequent_phrase_is_named_once(spark):
    docs = spark.createDataFrame([("en", "one two three four")] * 64, "lang string, text string").repartition(8)
    counted = phrases.written(phrases._counts(docs, 2, None, None), "counted")
    frequent = phrases._filter(counted)
    assert phrases._names(docs, 2, frequent, phrases._filter(phrases._turns(counted)), own=True).where("key IS NOT NULL").count() == 7
    expected = {("en", "", 256)} | {("en", p, 64) for p in ["one", "two", "three", "four", "one two", "two three", "three four"]}
    # also if other tasks get the rows than when they were counted
    for rows in (counted, counted.withColumn("turn", F.lit(1 << 20))):
        assert {tuple(r) for r in phrases._named(docs, 2, rows, frequent).collect()} == expected


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id bigint, text string, lang string")).collect() == []
