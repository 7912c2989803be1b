"""Templates whose variable words stand anywhere. All lines are made up for the tests."""

import random

from briskload.llm import templates


def _dropped(spark, texts):
    df = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id bigint, text string, _doc string, _lines int")
    found = templates.drop_recurring_lines(df)
    assert set(found.columns) == {"doc_id", "text", "_doc", "_lines", "n_dropped"}
    return {r.doc_id: r.n_dropped for r in found.collect()}


def test_short_and_long_templates_with_variable_words(spark):
    rng = random.Random(1)
    name = lambda: "".join(rng.choices("abcdefghijklmnop", k=9)).title()
    fixed = [f"word{chr(97 + i)}" for i in range(24)]
    short = [f"Posted by {name()}" for _ in range(10)]
    long = [" ".join(name() if i % 3 == 2 else w for i, w in enumerate(fixed)) for _ in range(12)]
    leading = [f"{name()} {name()} wrote this comment at noon" for _ in range(7)]
    own = [" ".join(name() for _ in range(6)) for _ in range(12)]
    texts = ["\n".join([o, *(x[i] for x in (short, long, leading) if i < len(x))]) for i, o in enumerate(own)]
    assert _dropped(spark, texts) == {i: 0 if i == 0 else sum(i < len(x) for x in (short, long, leading)) for i in range(12)}


def test_prose_with_common_words_stays(spark):
    rng = random.Random(2)
    rare = lambda: "".join(rng.choices("qrstuvwxyz", k=8))
    texts = [f"The {rare()} of {rare()} is {rare()} {rare()}" for _ in range(40)]
    assert set(_dropped(spark, texts).values()) == {0}
