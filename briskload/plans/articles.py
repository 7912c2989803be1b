"""What the collected articles tell: their history over time and who writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from briskload.operators.clean import conform_schema, drop_incomplete
from briskload.plans.loads import read_target
from briskload.schema import KEY, RECORD_FIELDS, TARGET_RECORD
from briskload.sources.store import VersionedTable, new_folder
from briskload.sources.tables import FEED, read_table

HISTORY = StructType([*TARGET_RECORD.fields, StructField("version_no", IntegerType()),
                      StructField("valid_from", TimestampNTZType()), StructField("valid_to", TimestampNTZType())])


def periods(versions: DataFrame) -> DataFrame:
    """The periods during which each uid's content stayed the same, from its versions by rising ``seq``.

    Takes the 43 typed columns with ``seq`` and ``received_at``. A version equal to the one before it,
    such as a repeated delivery, continues that one's period.
    """
    by_arrival = Window.partitionBy(KEY).orderBy("seq")
    content = F.struct(*RECORD_FIELDS)
    opened = (versions.withColumn("_same", content.eqNullSafe(F.lag(content).over(by_arrival)))
              .where(~F.col("_same")))
    return opened.select(*RECORD_FIELDS, F.row_number().over(by_arrival).alias("version_no"),
                         F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_arrival).alias("valid_to"))


def article_history(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Every loadable version of each article with the time during which it was current.

    Versions without all required dates are left out, so the one before stays current. The history is
    written as a table, at ``history_path`` or in a folder of its own.
    """
    versions = drop_incomplete(conform_schema(read_table(spark, root, FEED), keep=["seq", "received_at"]))
    table = VersionedTable(history_path or new_folder(spark, "article_history"), HISTORY)
    table.write(periods(versions))
    return table.read(spark)


def profile_authors(target: DataFrame) -> DataFrame:
    """Per author (name and authtype as exact text) their articles, first authorships, journals and years.

    An article counts once for an author however often its list repeats them; authors without a name
    have no row but keep their place in the list.
    """
    author = "named_struct('name', a.name, 'authtype', a.authtype)"
    listed = target.select(
        "pubdate", "nlmuniqueid", F.expr("authors[0]").alias("_first"),
        F.explode(F.expr(f"array_distinct(transform(filter(authors, a -> a.name <> ''), a -> {author}))")).alias("a"))
    first = F.col("a.name").eqNullSafe(F.col("_first.name")) & F.col("a.authtype").eqNullSafe(F.col("_first.authtype"))
    return listed.groupBy(F.col("a.name").alias("name"), F.col("a.authtype").alias("authtype")).agg(
        F.count("*").alias("articles"), F.count_if(first).cast("bigint").alias("first_author"),
        F.count_distinct("nlmuniqueid").alias("journals"), F.min("pubdate").alias("first_pubdate"), F.max("pubdate").alias("last_pubdate"))


def author_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Who writes the articles of the current target."""
    return profile_authors(read_target(spark, root))
