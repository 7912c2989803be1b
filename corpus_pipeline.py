"""Prepares a corpus for training: language, boilerplate lines, near-duplicates, source mix, pieces.

Each stage works on the documents that the one before it kept, reads them from a written table and
returns them with their columns; the last one returns their pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briskload.llm import jaccard, languages, mixing, pieces, templates
from briskload.llm.tables import written
from briskload.sources.tables import read_table

# A text in a known language has at least this share of n-grams that the language uses.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach."""
    return languages.in_known_languages(docs, languages.learn_languages(docs.where(~languages.held_out())), LEAST_SCORE)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents; those with no other lines go."""
    dropped = F.col("n_dropped") > 0
    return (templates.drop_recurring_lines(docs)
            .where(~dropped | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(dropped, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return jaccard.keep_first(docs, jaccard.near_duplicates(docs))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, so some repeat and some go."""
    return mixing.take_copies(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document."""
    return pieces.encode_texts(docs, pieces.Vocabulary.load())


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixing", mix_to_targets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
