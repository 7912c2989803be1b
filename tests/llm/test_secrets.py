"""Secret scans against a plain version, and on very long strings. All strings are made up for the tests."""

import random
import re
import string
from collections import Counter
from math import log2

from briskload.llm import secrets


def _plain_peak(text, window=secrets.WINDOW):
    def entropy(part):
        return -sum(c / window * log2(c / window) for c in Counter(part).values())
    return max((entropy(text[i : i + window]) for i in range(len(text) - window + 1)), default=0.0)


def _plain_secrets(text):
    """Spans of candidates by entropy, for texts without known forms."""
    out = []
    for m in re.finditer(secrets.CANDIDATE, text):
        found = m.group()
        if any(re.search(p, found) for p in secrets.ALLOWED):
            continue
        bound = next((least for p, least in secrets.CLASSES.values() if re.search(p, found)), None)
        if bound is not None and _plain_peak(found) >= bound - 1e-9:
            out.append(f"entropy:{m.start()}:{m.end()}")
    return ",".join(out)


def test_entropy_spans_equal_plain_version(spark):
    rng = random.Random(11)
    kinds = [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
             string.ascii_letters, "ab1", "GHIJ+/=", string.ascii_lowercase]
    texts = []
    for i in range(300):
        parts = ["".join(rng.choices(rng.choice(kinds), k=rng.choice([5, 19, 20, 21, 60, 199, 219, 220, 700]))) for _ in range(rng.randrange(5))]
        texts.append((i, " é ".join(parts)))
    df = spark.createDataFrame(texts, "doc_id int, text string")
    # hex runs and the like belong to the known forms
    found = secrets.find_secrets(df).where("base_spans = ''").collect()
    assert len(found) > 200
    want = dict(texts)
    assert {r.doc_id: r.spans for r in found} == {r.doc_id: _plain_secrets(want[r.doc_id]) for r in found}


def test_very_long_strings(spark):
    rng = random.Random(3)
    letters = "".join(rng.choices(string.ascii_letters + "0123456789", k=1_000_000))
    df = spark.createDataFrame([(0, "=" * 1_000_000), (1, "a/b/" * 250_000), (2, letters), (3, "Abc" * 300_000)], "doc_id int, text string")
    found = {r.doc_id: r.n_entropy for r in secrets.find_secrets(df).collect()}
    assert found == {0: 0, 1: 0, 2: 1, 3: 0}
