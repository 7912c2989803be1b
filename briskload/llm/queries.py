"""Jobs of the corpus operators over the tables of a folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briskload.llm import (
    clusters, grades, jaccard, languages, mixing, passages, phrases, pieces, repetition, search, secrets, templates, toxicity,
)
from briskload.sources.tables import read_table


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, root, "documents")
    known = languages.learn_languages(docs.where(~languages.held_out()))
    return (languages.identify_languages(docs, known)
            .select("doc_id", languages.held_out().alias("held_out"), "lang_pred", "score"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources have the target weights."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best matches, by exact inner product, of every hundredth vector among all others."""
    vectors = read_table(spark, root, "embeddings")
    return search.top_matches(vectors.where("vec_id % 100 = 0"), vectors)


def check_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    return repetition.repetition_report(read_table(spark, root, "documents"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Spans of probable secrets in every document, with a digest of those of known forms."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans")


def grade_quality(spark: SparkSession, root: str) -> DataFrame:
    """The expected grade of every document and whether it likely reaches the top grade.

    Only the labelled documents that aren't held out are learned from.
    """
    docs = read_table(spark, root, "documents")
    ratings = grades.grades_from_labels(read_table(spark, root, "labels")).where(~languages.held_out())
    return (grades.grade_documents(docs, grades.learn_grades(docs, ratings))
            .withColumn("held_out", languages.held_out()))


def drop_template_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines of templates that recur across documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return templates.drop_recurring_lines(docs).select("doc_id", "n_dropped", "text")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, named by its smallest id."""
    return jaccard.near_duplicates(read_table(spark, root, "documents"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of earlier ones, and a digest of the rest."""
    return (passages.drop_passages(read_table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece pieces of every document, and whether they decode to the same text."""
    return pieces.encode_texts(read_table(spark, root, "documents"), pieces.Vocabulary.load())


def group_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every 64-dimensional vector, with a digest of its centroid."""
    return (clusters.cluster_vectors(read_table(spark, root, "embeddings"), dims=64)
            .withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid"))


def rate_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from labels and texts that aren't held out."""
    docs = read_table(spark, root, "documents")
    known = ~toxicity.held_out()
    model = toxicity.learn_toxicity(docs.where(known), read_table(spark, root, "labels").where(known))
    return toxicity.score_toxicity(docs, model).select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words go together most."""
    return phrases.collocations(read_table(spark, root, "documents"))
