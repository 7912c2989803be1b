"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few texts are ever confirmed as toxic, and those without a label aren't all clean. A classifier that
took them for clean would learn to miss. With the share of toxic texts (the class prior) known, the
loss on clean texts follows from unlabelled ones: it is their loss as if clean, less the part that
toxic texts have in it. That difference can't be negative in truth; where a fit drives it below zero
it has begun to learn the unlabelled texts by heart, and the step goes back instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briskload.llm.words import Block, blocks, runs, span_hashes, sums, text_column

BUCKETS = 1 << 18
CONFIRMED_ROWS = 6_000  # toxic texts that the fit reads at most, chosen by a hash of the key
UNLABELLED_ROWS = 12_000  # unlabelled texts, likewise
LEAST_TEXTS = 4  # a word counts if it is in so many of them
STEPS = 120  # the weights of the second half are averaged
RATE = 0.4
RARE = 0.002  # words in a smaller share of the texts don't take longer steps
LEAST_PULL = 0.007  # a word needs so much of the loss to have any weight, over the root of the toxic texts
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed runs of letters of each text, and where each text's begin."""
    text, starts, ends = runs(block, _LETTER)
    bucket = span_hashes(block.data, starts, ends) & np.uint64(BUCKETS - 1)
    seen = np.unique(text.astype(np.uint64) * np.uint64(BUCKETS) + bucket)
    return (seen % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(seen, np.arange(len(block) + 1, dtype=np.uint64) * np.uint64(BUCKETS))


@dataclass
class ToxicityModel:
    """weights: one per hashed word, and last the one of every text."""

    weights: np.ndarray

    def scores(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(sums(self.weights[words], bounds) + self.weights[-1], -40, 40)))


def fit(words: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Minimises the loss of toxic texts plus the corrected one of clean texts, with few words preferred.

    toxic: whether each text is a confirmed one; the others are unlabelled. prior: share of toxic texts.
    """
    model = ToxicityModel(np.zeros(BUCKETS + 1))
    model.weights[-1] = np.log(prior / (1 - prior)) if 0 < prior < 1 else -5.0
    if not 0 < toxic.sum() < len(toxic):
        return model
    often = (np.bincount(words, minlength=BUCKETS) >= LEAST_TEXTS)[words]
    words, bounds = words[often], np.concatenate([[0], np.cumsum(often)])[bounds]
    text = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    confirmed, unlabelled = prior * toxic / toxic.sum(), ~toxic / (~toxic).sum()
    rate = RATE / (np.bincount(words, (confirmed + unlabelled)[text], BUCKETS) + RARE)
    least = rate * LEAST_PULL / np.sqrt(toxic.sum())
    total = np.zeros_like(model.weights)
    for step in range(STEPS):
        chance = model.scores(words, bounds)
        as_clean = -np.log1p(-np.minimum(chance, 1 - 1e-12))
        clean_loss = ((unlabelled - confirmed) * as_clean).sum()
        clean_pull = (unlabelled - confirmed) * chance
        pull = clean_pull - confirmed * (1 - chance) if clean_loss >= 0 else -clean_pull
        moved = model.weights[:-1] - rate * np.bincount(words, pull[text], BUCKETS)
        model.weights[:-1] = np.sign(moved) * np.maximum(np.abs(moved) - least, 0)
        model.weights[-1] -= RATE * pull.sum()
        if 2 * step >= STEPS:
            total += model.weights
    return ToxicityModel(total / (STEPS // 2))


def learn_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", confirmed: int = CONFIRMED_ROWS, unlabelled: int = UNLABELLED_ROWS) -> ToxicityModel:
    """A model from documents that labels confirm as toxic (1) and from others taken as unlabelled.

    Clean labels serve only to estimate the prior, if none is given. The fit reads `confirmed` and
    `unlabelled` texts at most, whatever the size of the tables. A key with several labels is toxic
    if one says so. NULL labels, and texts that are NULL, don't count.
    """
    rated = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_toxic"))
    if prior is None:
        prior = rated.agg(F.avg((F.col("_toxic") == 1).cast("double"))).first()[0] or 0.0

    def some(keys: DataFrame, toxic: bool, rows: int) -> DataFrame:
        return keys.orderBy(F.xxhash64("_key"), "_key").limit(rows).withColumn("_confirmed", F.lit(toxic))

    texts = docs.where(F.col(text).isNotNull())
    toxic = some(rated.where("_toxic = 1").select("_key"), True, confirmed)
    chosen = F.broadcast(toxic.unionByName(some(texts.select(F.col(key).alias("_key")), False, unlabelled)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch), lower=True):
                words, bounds = _words(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words.astype(np.int32)))],
                    names=["confirmed", "words"])

    found = (texts.join(chosen, F.col(key) == F.col("_key")).select(F.col("_confirmed").alias("confirmed"), F.col(text).alias("text"))
             .mapInArrow(extract, "confirmed boolean, words array<int>").toArrow())
    if not found.num_rows:
        return fit(np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64), np.zeros(0, dtype=bool), prior)
    lists = found.column("words").combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    return fit(lists.flatten().to_numpy().astype(np.int64), bounds, found.column("confirmed").to_numpy(), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """How likely every whole text is toxic: key, score and predicted (1 if the score is `least` or more).

    A NULL or empty text has the score of a text without known words. Rows are judged alone; other
    columns don't matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch), lower=True):
                score = shared.value.scores(*_words(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(score), pa.array((score >= least).astype(np.int32))],
                    names=[batch.schema.names[0], "score", "predicted"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key), F.col(text).alias("text"))
            .mapInArrow(predict, f"`{key}` {kind}, score double, predicted int"))


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, kept from learning to measure the scores."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))
