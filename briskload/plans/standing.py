"""Who stands at the centre of joint work: a random reader's long-run place among authors.

The reader goes from an author to one of the author's articles, then to one of its authors, and now
and then to any author of all. A score divided by its author's number of articles satisfies a linear
system whose matrix averages over articles and their authors. Its eigenvalues lie between 1 - FOLLOW
and 1, so Chebyshev steps solve it in a few passes over the author lists, at any size of the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from briskload.plans.loads import read_target
from briskload.sources.store import new_folder

FOLLOW = 0.85  # how often the reader follows an article instead of picking any author
TOLERANCE = 0.0002  # relative error of every score; scaling the sum to 1 may double it


def _saved(df: DataFrame, folder: str) -> DataFrame:
    """The same rows, read from a table, so that no later pass computes them again."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def rank_authors(target: DataFrame) -> DataFrame:
    """name, articles and score of every author; the scores sum to 1.

    Authors are told apart by their exact name. NULL and empty names don't count, and a name counts
    once for an article. Each row is an article of its own. Without authors there are no rows.
    """
    spark = target.sparkSession
    work = new_folder(spark, "author_standing")
    names = "array_distinct(transform(filter(authors, a -> a.name <> ''), a -> a.name))"
    articles = target.select(F.monotonically_increasing_id().alias("article"), F.expr(names).alias("names"))
    listed = _saved(articles.select("article", F.explode("names").alias("name")), f"{work}/listed")
    authors = _saved(listed.groupBy("name").agg(F.count("*").alias("articles"))
                     .withColumn("author", F.monotonically_increasing_id()), f"{work}/authors")
    links = _saved(listed.join(authors, "name").select("article", "author"), f"{work}/links")

    # value: score / articles, in units of 1 / number of authors; own: what it is for lone authors
    state = authors.select("author", (1 / F.col("articles")).alias("own")).withColumns({"value": F.col("own"), "step": F.lit(0.0)})
    centre, spread = 1 - FOLLOW / 2, FOLLOW / 2
    score = (F.col("value") - F.col("step")) * F.col("articles")  # the error is that of the value before its last step
    rate, passes = 0.0, 0
    while True:
        around = (links.join(state, "author")
                  .withColumn("near", F.avg("value").over(Window.partitionBy("article")))
                  .groupBy("author").agg(F.avg("near").alias("near"), *(F.first(c).alias(c) for c in ("own", "value", "step"))))
        # the relative error of a value is at most the greatest share that is missing of a fresh start
        missing = (1 - FOLLOW) * F.col("own") + FOLLOW * F.col("near") - F.col("value")
        before, rate = rate, 1 / (2 * centre / spread - rate) if passes else spread / centre
        step = rate * before * F.col("step") + (2 * rate / spread if passes else 1 / centre) * F.col("missing")
        state = _saved(around.withColumn("missing", missing).withColumn("step", step)
                       .select("author", "own", (F.col("value") + F.col("step")).alias("value"), "step",
                               (F.abs("missing") / ((1 - FOLLOW) * F.col("own"))).alias("error")), f"{work}/pass={passes}")
        error, total = state.join(authors, "author").agg(F.max("error"), F.sum(score)).first()
        if error is None or error <= TOLERANCE:
            break
        state, passes = state.drop("error"), passes + 1
    return authors.join(state, "author").select("name", "articles", (score / F.lit(total)).alias("score"))


def author_standing(spark: SparkSession, root: str) -> DataFrame:
    """The standing of every author of the current target."""
    return rank_authors(read_target(spark, root))
