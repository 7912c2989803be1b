"""Quality classifier: ordinal regression on graded ratings over hashed words.

All grades share one weight per hashed word; ordered thresholds split the score line into grades
(cumulative logits). That gives an expected grade and the probability of reaching a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briskload.llm.words import Block, blocks, sums, text_column, word_hashes

BUCKETS = 1 << 18
SAMPLE_ROWS = 12_000  # rated texts that the fit reads at most, chosen by a hash of the key
LEAST_SHARE = 0.002  # a word counts if it is in this share of them
LEAST_TEXTS = 5  # and in so many
STEPS = 120
RATE = 0.05
SHRINK = 2e-4

# What words alone don't show: shares of a text's bytes, and how many of its words are new.
_SHAPES = ("upper case", "digits", "signs", "distinct words")
_SCALE = 10.0
_CLASS = np.zeros((3, 256), dtype=bool)
_CLASS[0, ord("A") : ord("Z") + 1] = True
_CLASS[1, ord("0") : ord("9") + 1] = True
_CLASS[2, list(b"#*$%&|<>!{}[]\\^~=_@")] = True
_FOLD = np.full(256, 0, dtype=np.uint8)
_FOLD[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = 1


def _features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words of each text, where each text's begin, and its shape shares."""
    # signs around a word don't count
    inner = np.concatenate([[0], np.cumsum(_FOLD[block.data])])
    starts, ends = block.starts.copy(), block.ends.copy()
    for _ in range(3):
        starts += (starts < ends) & (_FOLD[block.data[np.minimum(starts, len(block.data) - 1)]] == 0)
        ends -= (starts < ends) & (_FOLD[block.data[np.maximum(ends - 1, 0)]] == 0)
    text = block.text_of_word()
    some = inner[ends] > inner[starts]
    trimmed = Block.__new__(Block)
    trimmed.data, trimmed.starts, trimmed.ends = block.data, starts[some], ends[some]
    bucket = word_hashes(trimmed) & np.uint64(BUCKETS - 1)
    seen = np.unique(text[some].astype(np.uint64) * np.uint64(BUCKETS) + bucket)
    bounds = np.searchsorted(seen, np.arange(len(block) + 1, dtype=np.uint64) * np.uint64(BUCKETS))
    size = np.maximum(np.diff(block.bounds), 1)
    shape = [sums(c[block.data].astype(np.int64), block.bounds) / size for c in _CLASS]
    shape.append(np.diff(bounds) / np.maximum(np.bincount(text[some], minlength=len(block)), 1))
    return (seen % np.uint64(BUCKETS)).astype(np.int64), bounds, np.stack(shape, axis=1) * _SCALE


@dataclass
class GradeModel:
    """weights: one per bucket, then per shape. cuts: rising thresholds between the grades."""

    weights: np.ndarray
    cuts: np.ndarray

    def scores(self, words: np.ndarray, bounds: np.ndarray, shape: np.ndarray) -> np.ndarray:
        return sums(self.weights[words], bounds) + shape @ self.weights[BUCKETS:]

    def reach(self, score: np.ndarray) -> np.ndarray:
        """Per text the probability of a grade above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.cuts - score[:, None], -40, 40)))


def fit(words: np.ndarray, bounds: np.ndarray, shape: np.ndarray, grade: np.ndarray) -> GradeModel:
    """Maximum likelihood of the grades by gradient steps, with small weights preferred."""
    often = (np.bincount(words, minlength=BUCKETS) >= max(LEAST_TEXTS, LEAST_SHARE * len(grade)))[words]
    words, bounds = words[often], np.concatenate([[0], np.cumsum(often)])[bounds]
    top = int(grade.max()) if len(grade) else 1
    model = GradeModel(np.zeros(BUCKETS + len(_SHAPES)), np.linspace(-1.0, 1.0, max(top, 1)))
    text = np.repeat(np.arange(len(grade)), np.diff(bounds))
    at = np.arange(len(grade))
    moment, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    cut_moment, cut_second = np.zeros_like(model.cuts), np.zeros_like(model.cuts)
    for step in range(1, STEPS + 1 if len(grade) else 1):
        above = np.hstack([np.ones((len(grade), 1)), model.reach(model.scores(words, bounds, shape)), np.zeros((len(grade), 1))])
        slope = above * (1 - above)
        chance = np.maximum(above[at, grade] - above[at, grade + 1], 1e-9)
        pull = (slope[at, grade] - slope[at, grade + 1]) / chance
        own = np.zeros_like(above)
        own[at, grade] -= slope[at, grade] / chance
        own[at, grade + 1] += slope[at, grade + 1] / chance
        grad = np.concatenate([np.bincount(words, pull[text], BUCKETS), pull @ shape]) / len(grade) - SHRINK * model.weights
        cut_grad = own[:, 1:-1].mean(axis=0)
        for value, g, m, v in ((model.weights, grad, moment, second), (model.cuts, cut_grad, cut_moment, cut_second)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            value += RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        model.cuts.sort()
    return model


def learn_grades(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text",
                 grade: str = "grade", rows: int = SAMPLE_ROWS) -> GradeModel:
    """A model of the grades (0, 1, 2 ...) that ratings give to some of the documents.

    It is fitted on `rows` rated texts at most, whatever the size of the tables. Ratings that are
    NULL, or of documents without text, don't count.
    """
    rated = (ratings.where(F.col(grade).isNotNull()).groupBy(F.col(key).alias("_key"))
             .agg(F.min(grade).cast("int").alias("_grade"))
             .orderBy(F.xxhash64("_key"), "_key").limit(rows))
    sample = (docs.where(F.col(text).isNotNull()).join(F.broadcast(rated), F.col(key) == F.col("_key"))
              .select(F.col("_grade").alias("grade"), F.col(text).alias("text")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch), lower=False):
                words, bounds, shape = _features(block)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), lists,
                     pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * len(_SHAPES)), pa.array(shape.ravel()))],
                    names=["grade", "words", "shape"])

    found = sample.mapInArrow(extract, "grade int, words array<int>, shape array<double>").toArrow()
    if not found.num_rows:
        return GradeModel(np.zeros(BUCKETS + len(_SHAPES)), np.zeros(1))
    found = found.combine_chunks().sort_by("grade")
    words, shape = (found.column(c).combine_chunks() for c in ("words", "shape"))
    sizes = np.diff(words.offsets.to_numpy())
    return fit(words.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]),
               shape.flatten().to_numpy().reshape(-1, len(_SHAPES)), found.column("grade").to_numpy().astype(np.int64))


def grade_documents(docs: DataFrame, model: GradeModel, least: int | None = None, chance: float = 0.5,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """The expected grade of every whole text and the probability of reaching grade `least`.

    Returns key, expected_grade, tail_probability and selected (the probability is `chance` or
    more); `least` is the top grade if not given. A NULL or empty text is graded by the thresholds
    alone and never selected. Rows are judged alone; other columns don't matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    least = len(model.cuts) if least is None else least

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for block in blocks(text_column(batch)):
                above = known.reach(known.scores(*_features(block)))
                tail = above[:, least - 1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(above.sum(axis=1)), pa.array(tail),
                     pa.array((tail >= chance) & (block.counts() > 0))],
                    names=[batch.schema.names[0], "expected_grade", "tail_probability", "selected"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key), F.col(text).alias("text"))
            .mapInArrow(predict, f"`{key}` {kind}, expected_grade double, tail_probability double, selected boolean"))


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from two labels: 0 for a toxic text, 1 for one of low quality, 2 for a good one."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))
