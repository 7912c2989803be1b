"""Language identification with one bit-sliced Bloom filter for all languages.

Every slot of the filter holds a bit per language. A lookup ANDs the slots of a character n-gram
and so gives all languages that use it. Summed over a text, each language's hits, less those
expected from false positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briskload.llm.words import blocks, mix, text_column

GRAM = 4  # bytes of an n-gram
PROBES = 3
ROWS_PER_LANGUAGE = 2_000
MIN_RATE = 2e-5  # an n-gram belongs to a language if it makes up this share of its n-grams
MIN_RATIO = 0.1  # and at least this part of its share in the language that uses it most
UNKNOWN = "und"
BLOCK = 250_000
ROWS = 250  # texts whose lower-case copy is held at a time

# ASCII bytes other than letters all count as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 0x20
_BLANK = np.uint32(0x20202020)


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: the first text's number, n-grams, and where each text's begin."""
    for row in range(0, len(column), ROWS):
        padded = pc.binary_join_element_wise(" ", pc.utf8_lower(column.slice(row, ROWS)), "  ", "")
        for block in blocks(padded, size=BLOCK):
            data = np.concatenate([_FOLD[block.data], np.full(GRAM, 0x20, dtype=np.uint8)])
            grams = np.ndarray(len(block.data), dtype="<u4", buffer=data, strides=(1,)).copy()
            last = (block.bounds[1:, None] - np.arange(1, GRAM)).ravel()  # these reach into the next text
            grams[last] = _BLANK
            yield row + block.first, grams, block.bounds


@dataclass
class LanguageFilter:
    """langs: names in order. slots: a row of bit masks, 64 languages each. chance: false positives."""

    langs: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @staticmethod
    def places(grams: np.ndarray, size: int) -> list[np.ndarray]:
        h = mix(grams.astype(np.uint64) + np.uint64(1))
        return [((h >> np.uint64(21 * i)) & np.uint64(size - 1)).astype(np.int64) for i in range(PROBES)]

    @classmethod
    def build(cls, langs: list[str], lang: np.ndarray, grams: np.ndarray) -> LanguageFilter:
        """From pairs of a language's number and an n-gram that it uses."""
        most = int(np.bincount(lang, minlength=1).max()) if len(lang) else 1
        size = 1 << min(21, max(10, int(most * 8).bit_length()))
        slots = np.zeros((max(1, -(-len(langs) // 64)), size), dtype=np.uint64)
        chance = np.zeros(len(langs))
        for i in range(len(langs)):
            own = np.unique(np.concatenate(cls.places(grams[lang == i], size)))
            slots[i // 64, own] |= np.uint64(1 << i % 64)
            chance[i] = (len(own) / size) ** PROBES
        return cls(langs, slots, chance)

    def shares(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text and language: the share of n-grams that the language uses, corrected."""
        real = grams != _BLANK
        count = np.concatenate([[0], np.cumsum(real)])[bounds]
        places = self.places(grams[real], self.slots.shape[1])
        total = np.maximum(np.diff(count), 1)
        out = np.zeros((len(bounds) - 1, len(self.langs)))
        for row in range(len(self.slots)):
            mask = self.slots[row][places[0]]
            for place in places[1:]:
                mask &= self.slots[row][place]
            for i in range(64 * row, min(64 * row + 64, len(self.langs))):
                hits = np.concatenate([[0], np.cumsum((mask >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
                found = np.diff(hits[count])
                out[:, i] = (found / total - self.chance[i]) / (1 - self.chance[i])
        return np.clip(out, 0, 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = batch.column(0).dictionary_encode()
        code = lang.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
        for first, grams, bounds in _grams(text_column(batch)):
            of = np.repeat(code[first : first + len(bounds) - 1], np.diff(bounds))
            keys, n = np.unique((of << np.uint64(32) | grams)[grams != _BLANK], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                 pa.array((keys & np.uint64(2**32 - 1)).astype(np.int64)), pa.array(n.astype(np.int64))],
                names=["lang", "gram", "n"])


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageFilter:
    """A filter learned from labelled texts.

    About `rows_per_language` texts of each language are read, chosen by a hash of the key; that
    bounds the fit at any size of the table. Rows without text or language don't count.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageFilter([], np.zeros((1, 1024), dtype=np.uint64), np.zeros(0))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))))
    luck = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / (1 << 30)
    counts = (labelled.where(luck < share[F.col(lang)])
              .select(F.col(lang).alias("lang"), F.col(text).alias("text"))
              .mapInArrow(_count_grams, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = {r[0]: r[1] for r in counts.groupBy("lang").agg(F.sum("n")).collect()}
    if not totals:
        return LanguageFilter([], np.zeros((1, 1024), dtype=np.uint64), np.zeros(0))
    total = F.create_map(*(F.lit(x) for k, n in totals.items() for x in (k, float(n))))
    # at most 1 / MIN_RATE n-grams of a language pass, whatever the corpus
    found = counts.where(F.col("n") / total[F.col("lang")] >= MIN_RATE).toPandas()
    langs = sorted(totals)
    found["rate"] = found["n"] / found["lang"].map(totals)
    found = found[found["rate"] >= MIN_RATIO * found.groupby("gram")["rate"].transform("max")]
    code = found["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(dtype=np.int64)
    return LanguageFilter.build(langs, code, found["gram"].to_numpy(dtype=np.int64))


def _judged(model: LanguageFilter, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: the first text's number, and each one's best language and score."""
    letters = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
    for first, grams, bounds in _grams(column):
        n = len(bounds) - 1
        some = letters[first : first + n] & (len(model.langs) > 0)
        best, score = np.full(n, len(model.langs)), np.zeros(n)
        if model.langs:
            shares = model.shares(grams, bounds)
            best = np.where(some, shares.argmax(axis=1), best)
            score = np.where(some, shares.max(axis=1), score)
        yield first, best, score


def identify_languages(docs: DataFrame, known: LanguageFilter, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text: key, lang_pred and score (0 to 1).

    The score is the share of the text's n-grams that the language uses. `und` with score 0 stands
    for a text that is NULL or has no letter, and for every text if no language was learned. Among
    equal scores the first language by name wins. Rows are judged alone; other columns don't matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.langs, UNKNOWN], dtype=object)
        for batch in batches:
            for first, best, score in _judged(shared.value, text_column(batch)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(best)), pa.array(names[best], type=pa.string()), pa.array(score)],
                    names=[batch.schema.names[0], "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key), F.col(text).alias("text"))
            .mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double"))


def in_known_languages(docs: DataFrame, known: LanguageFilter, least_score: float, text: str = "text") -> DataFrame:
    """The rows of docs, with all their columns, whose text scores `least_score` or more in some language.

    Each row is judged by its own text, so keys may be NULL or repeat. Texts that are NULL or have no
    letter go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, best, score in _judged(shared.value, text_column(batch, text)):
                good = (best < len(shared.value.langs)) & (score >= least_score)
                yield batch.slice(first, len(best)).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: str = "doc_id"):
    """True for the quarter of the rows, by checksum of the key, that learning never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))
