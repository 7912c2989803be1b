"""Quality rules on repetition: how much of a text lies inside its own duplicated n-grams and lines.

Rolling hashes of several n-gram lengths find the duplicates; what counts is the share of word
characters they cover, the first copy included. Only starts whose shorter n-gram repeats are
carried on to the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briskload.llm.words import (Block, blocks, mix, ngram_hashes, span_hashes, sums, text_column,
                                 whole_ngrams, word_hashes)

# Largest share of word characters inside duplicated n-grams of each length, and inside lines
# equal to an earlier one: the limits published for the MassiveText corpus.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
MIN_WORDS = 20
WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHARES = ("dup_line_share", *(f"dup_{n}gram_share" for n in NGRAM_LIMITS))
_TEXT = np.uint64(0xA0761D6478BD642F)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _covered(total: int, starts: np.ndarray, n: int) -> np.ndarray:
    """Which of `total` words lie in an n-gram that begins at one of the starts."""
    edge = np.zeros(total + 1, dtype=np.int64)
    edge[starts] += 1
    edge[starts + n] -= 1
    return np.cumsum(edge[:-1]) > 0


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line that holds a word, and its text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    per_text = np.diff(np.searchsorted(breaks, block.bounds)) + 1
    starts = np.sort(np.concatenate([block.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, block.bounds[1:]]))
    text = np.repeat(np.arange(len(block)), per_text)
    some = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    return starts[some], ends[some], text[some]


def _measure(block: Block) -> dict[str, np.ndarray]:
    points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    sizes = points[block.ends] - points[block.starts]
    out = {"n_words": block.counts(), "word_chars": sums(sizes, block.word_bounds),
           "n_symbols": sums(_SYMBOL[block.data].astype(np.int64), block.bounds)}
    whole = np.maximum(out["word_chars"], 1)

    starts, ends, text = _lines(block)
    keys = mix(span_hashes(block.data, starts, ends) + text.astype(np.uint64) * _TEXT)
    later = np.ones(len(keys), dtype=bool)
    later[np.unique(keys, return_index=True)[1]] = False
    out["n_dup_lines"] = np.bincount(text[later], minlength=len(block))
    in_words = np.concatenate([[0], np.cumsum(sizes)])
    chars = in_words[np.searchsorted(block.starts, ends)] - in_words[np.searchsorted(block.starts, starts)]
    out["dup_line_share"] = np.bincount(text[later], chars[later], minlength=len(block)) / whole

    words, least = word_hashes(block), min(NGRAM_LIMITS)
    total = len(words)
    of_word = block.text_of_word()
    live = np.flatnonzero(whole_ngrams(block, least))
    keys = ngram_hashes(words, least)[live] + of_word[live].astype(np.uint64) * _TEXT
    for n in NGRAM_LIMITS:
        if n > least:
            fits = live + n <= total
            fits[fits] = of_word[live[fits]] == of_word[live[fits] + n - 1]
            live, keys = live[fits], keys[fits]
            keys = mix(keys * _TEXT + words[live + n - 1])
        twice = _repeated(keys)
        live, keys = live[twice], keys[twice]
        covered = _covered(total, live, n)
        out[f"dup_{n}gram_share"] = sums(np.where(covered, sizes, 0), block.word_bounds) / whole
        if n == WINDOW:
            out["n_repeat_words"] = sums(covered.astype(np.int64), block.word_bounds)
    return out


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(text_column(batch)):
            found = _measure(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)),
                 *(pa.array(found[c].astype(np.int64)) for c in _COUNTS),
                 *(pa.array(found[c].astype(np.float64)) for c in _SHARES)],
                names=[batch.schema.names[0], *_COUNTS, *_SHARES])


def _verdict() -> tuple[Column, Column]:
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    fine = F.col("dup_line_share") <= LINE_LIMIT
    for n, limit in NGRAM_LIMITS.items():
        fine = fine & (F.col(f"dup_{n}gram_share") <= limit)
    return failed, fine


def repetition_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Repetition measures of every text and whether it passes the limits.

    Returns key, n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier one), n_repeat_words (words inside 8-word windows found twice or
    more), the share of word characters inside duplicated lines and n-grams, base_failed (too
    short, or over 30 % of the words repeat) and kept. A NULL or empty text has no words, so it
    fails. Each row is judged alone: repeated rows give repeated results, and other columns of
    the table don't matter.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = ", ".join([f"`{key}` {kind}", *(f"{c} bigint" for c in _COUNTS), *(f"{c} double" for c in _SHARES)])
    measured = docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(_rows, schema)
    failed, fine = _verdict()
    return measured.withColumns({"base_failed": failed, "kept": ~failed & fine})
