"""An order of word n-grams that puts those likely to be in many texts last.

N-grams of rare words come first, then those of common words, and last those that were counted in
many texts. Any order gives right results where it is used; this one makes chance matches few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briskload.llm.words import Block, blocks, ngram_hashes, text_column, whole_ngrams, word_hashes

COMMON_SHARE = 1e-4  # n-grams in more than this share of the texts are common
COUNT_AT_ONCE = 3_000_000
COMMON_WORD = 1e-4  # words that make up this share of all are counted
COUNTED = 128  # classes from here on are those of counted n-grams; each doubles their number of texts
CLASS = np.uint64(56)  # a ranked n-gram: 8 bits for how common it is, 56 of its hash


def whole_grams(block: Block, n: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each n-gram that lies within one text."""
    whole = np.flatnonzero(whole_ngrams(block, n))
    return block.text_of_word()[whole], ngram_hashes(words, n)[whole]


def distinct(of: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In the order of texts and keys, each once."""
    order = np.lexsort((keys, of))
    of, keys = of[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
    return of[new], keys[new]


def common_grams(docs: DataFrame, n: int, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and frequency classes of the n-grams in many texts of column `text`.

    Only n-grams that repeat among some millions in a row are counted together, which an n-gram in
    many texts does. How many pass is bounded by the share, not by the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def often() -> pa.RecordBatch:
            keys, times = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys[times > 1].view(np.int64)), pa.array(times[times > 1])], names=["key", "n"])

        for batch in batches:
            for block in blocks(text_column(batch), lower=lower):
                waiting.append(distinct(*whole_grams(block, n, word_hashes(block)))[1])
                size += len(waiting[-1])
                if size >= COUNT_AT_ONCE:
                    yield often()
                    waiting, size = [], 0
        if waiting:
            yield often()

    least = max(3.0, COMMON_SHARE * docs.count())
    found = (docs.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least).toPandas())
    keys = found["key"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    level = COUNTED + np.log2(np.maximum(found["n"].to_numpy(dtype=float) / max(least, 1), 1)).astype(np.uint64)
    return keys[order], level[order]


def common_words(docs: DataFrame, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, of the words that make up a good share of column `text`, and how much
    more common each is than the least of them, in eighths of a doubling."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch), lower=lower):
                keys, times = np.unique(word_hashes(block), return_counts=True)
                often = times >= COMMON_WORD * times.sum()
                keys, times = np.append(keys[often].view(np.int64), 0), np.append(times[often], times.sum())
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], names=["key", "n"])

    found = docs.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    found = found.sort_values("n", ascending=False)  # key 0 holds the number of all words
    keys, n = found["key"].to_numpy(dtype=np.int64)[1:].view(np.uint64), found["n"].to_numpy(dtype=float)
    bits = np.log2(np.maximum(n[1:] / (COMMON_WORD * max(n[0], 1)) if len(n) else n, 1))
    order = np.argsort(keys)
    return keys[order], np.round(8 * bits[order]).astype(np.int64)


def _known(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The value of each key in a table ordered by keys; 0 for others."""
    known, value = table
    if not len(known):
        return np.zeros(len(keys), dtype=value.dtype)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, value[at], value.dtype.type(0))


def commonness(words: np.ndarray, table: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """A class below COUNTED for the n-gram that begins at each word, from its words alone."""
    ahead = np.concatenate([[0], np.cumsum(_known(words, table))])
    ends = np.minimum(np.arange(len(words)) + n, len(words))
    return np.minimum((ahead[ends] - ahead[:-1]) // 8, COUNTED - 1).astype(np.uint64)


def ranked(keys: np.ndarray, common: tuple[np.ndarray, np.ndarray], level: np.ndarray | None = None) -> np.ndarray:
    """Keys whose order puts common n-grams last; level: their classes by commonness."""
    counted = _known(keys, common)
    if level is not None:
        counted = np.maximum(counted, level)
    return keys >> np.uint64(8) | counted.astype(np.uint64) << CLASS
