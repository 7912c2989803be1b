"""Corpus operators against plain versions over small tables with odd rows, all made up here."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece

from briskload.llm import (grades, jaccard, languages, mixing, passages, pieces, repetition, search,
                           secrets, templates)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, root string"


def _words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, NULLs, empty and very long texts, in no order."""
    base, shared = _words(200, 1), _words(70, 2)
    texts = [" ".join(base), " ".join(base), " ".join(base[:100] + ["new"] + base[100:]), " ".join(base).upper(),
             " ".join(_words(60, 3) + shared + _words(60, 4)), "\n".join(_words(30, 5) + shared), None, "", "  \n\t ",
             "one", "one", "two words", "two  words", " ".join(_words(40_000, 6)), "ü é 漢字 \U0001f600", "a b c d a b c d " * 20]
    return [(i * 7 % 101, t, ["en", None, "fr"][i % 3], ["s", None, "t"][i % 3], i, i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _by_key(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repetition_counts(docs, empty, rows):
    found = _by_key(repetition.repetition_report(docs))
    for key, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        inside = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        assert (found[key].n_words, found[key].word_chars, found[key].n_repeat_words) == (
            len(words), sum(map(len, words)), len(inside))
    assert found[rows[0][0]].kept and not found[rows[15][0]].kept
    assert repetition.repetition_report(empty).count() == 0


def _components(rows: list[tuple]) -> dict:
    """Per key the size of its shingle set and its component, from all pairs."""
    sets = {}
    for key, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if r == old else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


def test_near_duplicates_match_all_pairs(docs, empty, rows):
    found = _by_key(jaccard.near_duplicates(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == _components(rows)
    assert jaccard.near_duplicates(empty).count() == 0


def test_near_copies_around_the_threshold(spark):
    """Families of texts that differ in a few words, so that many pairs just reach 80 % or just miss it."""
    rng, rows = random.Random(5), []
    for _ in range(40):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 30, 33, 60, 120, 300]))]
        for _ in range(10):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 30)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(50)}"
            rows.append((len(rows), " ".join(copy[: len(copy) - rng.randrange(1 + len(copy) // 8)])))
    expected = _components(rows)
    assert 40 < len({component for _, component in expected.values()}) < 300
    found = _by_key(jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == expected


def _without_earlier_passages(rows):
    """Per key its text without windows of 50 words that a smaller key has."""
    seen, left = {}, {}
    for key, text, *_ in sorted(rows, key=lambda r: r[0]):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            if seen.setdefault(window, key) < key:
                gone.update(range(i, i + 50))
        left[key] = " ".join(w for i, w in enumerate(words) if i not in gone)
    return left


def test_passages_of_earlier_documents_go(docs, empty, rows):
    found, words = _by_key(passages.drop_passages(docs)), {key: len(WORD.findall(text or "")) for key, text, *_ in rows}
    assert {k: r.text for k, r in found.items()} == _without_earlier_passages(rows)
    assert all((r.n_words, r.n_removed) == (words[k], words[k] - len(r.text.split())) for k, r in found.items())
    assert passages.drop_passages(empty).count() == 0


def test_passages_that_many_documents_quote(spark, monkeypatch):
    """A quoted text with other words around it in each document, and now and then a changed word."""
    monkeypatch.setattr(passages, "CROWDED", 5)
    rng, quoted = random.Random(8), _words(90, 7)
    texts = []
    for i in range(60):
        own = list(quoted)
        if i % 3 == 0:
            own[rng.randrange(len(own))] = f"changed{i}"
        texts.append((i, " ".join(_words(40, 100 + i) + own + _words(40, 200 + i))))
    found = _by_key(passages.drop_passages(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {k: r.text for k, r in found.items()} == _without_earlier_passages(texts)


def test_secret_spans(spark, empty):
    # Made-up credentials.
    texts = ['x password = "hunter2hunter2" y', "token=secret=abcdefghijklmnop", "token=short: abcdefghijklmnop",
             "é AKIAQWERTYUIOPASDF", "0123456789abcdef01", "key aB3dE5gH7jK9mN2pQ4sT6vW8 end", None, "",
             "6ba7b810-9dad-11d1-80b4-00c04fd430c8"]
    found = _by_key(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert [found[i].spans for i in range(9)] == [
        "assign:2:28", "assign:0:29", "", "access:2:20", "hex:0:18", "entropy:4:28", "", "", ""]
    assert secrets.find_secrets(empty).count() == 0


def test_secrets_of_every_character_class(spark):
    # Made-up keys: lower case with digits, upper case with digits, both cases without digits; then harmless names.
    texts = ["q7w3zk9x2mv5tb8n4rj6", "K7Q3ZMX2VW5TBN4RJ6PD", "qWzKxMvTbNrJpDsGhLcF", "backgroundColorTransition", "internationalization2021"]
    found = _by_key(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert [found[i].spans for i in range(5)] == ["entropy:0:20"] * 3 + ["", ""]


def test_mix_meets_targets(spark, docs, empty):
    made = [(i, " ".join(["w"] * (1 + i * 37 % 90)), ["a", "b", None][i % 3 if i % 5 else 0]) for i in range(900)]
    mixed = mixing.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string"))
    found = mixed.collect()
    assert sorted(found) == sorted(mixed.collect())
    for target in {r.target for r in found}:
        assert abs(sum(r.taken for r in found if r.target == target) - target) < 90
    assert all(r.taken <= 3 * r.size for r in found) and mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(empty).count() == 0


def test_copies_of_rows_without_or_with_equal_keys(spark):
    made = [(i // 3 if i % 2 else None, f"{i} " + "w " * (i % 7), ["a", "b"][i % 2]) for i in range(60)]
    table = spark.createDataFrame(made, "doc_id long, text string, source string")
    taken = Counter((r.source, r.text) for r in mixing.take_copies(table).collect())
    mixed = mixing.mix_sources(table).collect()
    assert sum(taken.values()) == sum(r.copies for r in mixed) and max(taken.values()) <= 3
    assert sum(n * len(text.split()) for (_, text), n in taken.items()) == sum(r.taken for r in mixed)


def test_one_row_of_each_group_stays(spark):
    texts = [(3, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f"), (5, "other words"), (None, "no key"), (None, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    kept = jaccard.keep_first(table, jaccard.near_duplicates(table)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([texts[0], *texts[3:]], key=str)


def test_targets_stop_at_repeats():
    assert mixing.source_targets({"a": 100, "b": 10, None: 100}) == {"b": 30.0, "a": 45.0, None: 135.0}


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=8).round(2).tolist()) for i in range(400)] + [(400 + i, [0.5] * 8) for i in range(30)]
    odd = [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [1.0, 2.0]), (1004, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in search.top_matches(table.where("vec_id % 100 = 0"), table).collect())
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors}
    expected = []
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert found == sorted(expected)


def test_top_matches_with_one_shuffle_partition(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(80)], "vec_id long, embedding array<double>").repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = search.top_matches(table.where("vec_id = 1"), table).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((r["rank"], r.vec_id) for r in found) == [(i, 80 - i) for i in range(1, 11)]


def test_copies_of_queries_are_never_broadcast(spark, capsys):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(80)], "vec_id long, embedding array<double>")
    search.top_matches(table.where("vec_id = 1"), table).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_top_matches_of_large_components(spark):
    table = spark.createDataFrame([(i, [100.0 * i, 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    found = search.top_matches(table.where("vec_id = 2"), table, k=2).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [
        (1, 4, 1024**2 * 80_001), (2, 3, 1024**2 * 60_001)]


def test_recurring_template_lines_go(spark, empty):
    texts = [f"{' '.join(_words(12, i))}\nPosted by user{i} on day {i}\nok" for i in range(8)] + [None, ""]
    found = _by_key(templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert found[0].text == texts[0] and found[8].text is None and found[9].text == ""
    assert all(found[i].text == texts[i].partition("\n")[0] for i in range(1, 8))
    assert templates.drop_recurring_lines(empty).count() == 0


def _without_recurring_lines(spark, lines):
    """What is left of each line when it follows a document's own words, all made up here."""
    texts = [(i, f"{' '.join(_words(12, i))}\n{line}") for i, line in enumerate(lines)]
    found = _by_key(templates.drop_recurring_lines(spark.createDataFrame(texts, "doc_id int, text string")))
    return [found[i].text.partition("\n")[2] for i in range(len(lines))]


def test_short_recurring_lines_go(spark):
    lines = ["All rights reserved."] * 6 + ["Page 1", "Page 2", "Page 3", "Page 4", "Page 5"] + ["11", "12", "13", "14", "15", " "] + [" "] * 5
    assert _without_recurring_lines(spark, lines) == [
        lines[0], *[""] * 5, "Page 1", *[""] * 4, "11", "12", "13", "14", "15", *[" "] * 6]


@pytest.mark.parametrize("form", ["Posted by {} {} on Monday", "{} {} wrote this on Monday", "Seen on Monday by {} {}",
                                  "{} and {} {} wrote this on Monday"])
def test_lines_with_adjacent_variable_words_go(spark, form):
    first, last = ["Ada", "Ben", "Cleo"], ["Frost", "Gray", "Hill"]
    lines = [form.format(*[first[i % 3], last[i // 3], last[i % 3]][:form.count("{}")]) for i in range(9)]
    assert _without_recurring_lines(spark, lines) == [lines[0], *[""] * 8]


def test_languages_of_unseen_texts(spark, docs, empty):
    spoken = {"aa": "lorem dolor amet sit", "bb": "kwik zumba waxy joke", "cc": "straße über müde grün"}
    made = []
    for i in range(300):
        lang = ["aa", "bb", "cc"][i % 3]
        rng = random.Random(i)
        made.append((i, " ".join(rng.choice(spoken[lang].split()) for _ in range(9)), lang))
    table = spark.createDataFrame([*made, (300, None, "aa"), (301, "12 - !", "bb")], "doc_id long, text string, lang string")
    found = _by_key(languages.identify_languages(table, languages.learn_languages(table.where(~languages.held_out()))))
    assert all(found[i].lang_pred == lang for i, _, lang in made)
    assert found[300].lang_pred == found[301].lang_pred == "und"
    assert languages.identify_languages(docs, languages.learn_languages(empty)).where("lang_pred <> 'und'").count() == 0


def test_rows_in_known_languages_stay(spark):
    """Rows are judged one by one, whatever their keys; all their columns stay."""
    made = [(i, "lorem dolor amet sit " * 3, "aa") for i in range(40)]
    odd = [(None, "lorem dolor amet", None), (None, "漢字", None), (7, "12 - !", None), (7, None, "aa"), (7, "sit amet", "x")]
    known = languages.learn_languages(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(odd)], "doc_id long, text string, lang string, lang_pred int")
    found = languages.in_known_languages(table, known, 0.3)
    assert found.schema == table.schema and sorted(r.lang_pred for r in found.collect()) == [0, 4]


def test_pieces_of_any_length():
    """A made-up vocabulary with a piece of 40 characters."""
    parts = ["ab" * 20]
    while len(parts[-1]) > 1:
        parts.append(parts[-1][: (len(parts[-1]) + 1) // 2])
        parts.append(parts[-2][len(parts[-1]) :])
    names = sorted({p[i : i + n] for p in ["ab" * 20] for n in (1, 2, 4, 8, 16, 20, 40) for i in range(0, 41 - n, n)} | {"▁"}, key=lambda p: (len(p), p))
    names = [n for n in names if len(n) in (1, 2, 4, 8, 16, 32, 40) or n == "▁"] + ["ab" * 16]
    vocabulary = pieces.Vocabulary(names, {n: i for i, n in enumerate(names)}, np.zeros(256, dtype=np.int64))
    text = "▁" + "ab" * 35
    sizes = np.array([len(text)])
    found, _ = pieces._encode_parts(vocabulary, text, sizes)
    assert [names[i] for i in found] == pieces.merge(text, vocabulary.rank)[0]


def test_grades_order_unseen_texts(spark, docs, empty):
    made = [(i, " ".join([*_words(20, i), *[["bad", "fair", "good"][i % 3]] * 2]), i % 3) for i in range(600)]
    table = spark.createDataFrame([*made, (600, None, 2)], "doc_id long, text string, grade int")
    found = _by_key(grades.grade_documents(table, grades.learn_grades(table, table.where("doc_id < 400"))))
    right = sum(found[i].selected == (grade == 2) for i, _, grade in made[400:])
    assert right >= 0.9 * 200 and not found[600].selected
    assert grades.grade_documents(docs, grades.learn_grades(docs, empty.selectExpr("doc_id", "1 AS grade"))).count() == docs.count()


def test_pieces_equal_the_library(docs, empty, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Vocabulary.load(path)
    encoded = pieces.encode_texts(docs, vocabulary)
    found, back = _by_key(encoded), _by_key(pieces.decode_pieces(encoded, vocabulary))
    for key, text, *_ in rows:
        assert found[key].pieces == library.encode(text or "") and back[key].text == (text or "") and found[key].exact
    assert pieces.encode_texts(empty, vocabulary).count() == 0


def test_digest_column_is_plain_sha256(docs, rows):
    from pyspark.sql import functions as F

    found = _by_key(passages.drop_passages(docs).withColumn("digest", F.sha2("text", 256)))
    assert all(r.digest == hashlib.sha256(r.text.encode()).hexdigest() for r in found.values())
