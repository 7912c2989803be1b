"""Written intermediate tables and size-checked joins for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briskload.sources.store import new_folder

# Tables of up to this many rows of a few numbers each are sent to every executor.
BROADCAST_ROWS = 1_000_000

# A word is a run of characters other than these separators.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read from a table written to the session's shared folder.

    What follows neither computes them again nor depends on an executor that may be lost.
    """
    folder = new_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def narrow(df: DataFrame) -> DataFrame:
    """A written table of a few numbers per row, for a join: broadcast if its row count allows."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def word_count(text: Column) -> Column:
    """Words of a text as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
