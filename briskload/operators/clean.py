"""Cleaning a batch: keep the last version per key, parse dates, drop invalid rows, conform.

The order matters and is kept on purpose: versions are deduplicated before dates are checked,
so a key whose last version is invalid leaves the batch instead of falling back to an older,
valid version, and its current row in the target stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from briskload.functions.dates import with_dates
from briskload.functions.text import blank_to_null, key_sql
from briskload.schema import (
    ARRAY_FIELDS,
    OPTIONAL_DATES,
    RECORD_FIELDS,
    REQUIRED_DATES,
    TARGET_RECORD,
)

_RANK = "_rank"


def keep_last(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order`` (later arrival wins).

    A row number filtered to 1 lets Spark cut each key to one row on the map side before the
    shuffle (WindowGroupLimit), so a hot key costs one row per input partition, not all its
    versions. Rows equal in ``order`` must be copies of each other.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)




def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_DATES) -> DataFrame:
    """Drop a row when any required column is NULL."""
    return df.dropna(how="any", subset=required)




def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _conformed_sql(name: str, present: set[str], types: dict, strict: bool) -> str:
    target = TARGET_RECORD[name].dataType.simpleString()
    if name not in present:
        return f"CAST(NULL AS {target}) AS {_q(name)}"
    if name == "uid":
        if isinstance(types[name], StringType):
            return f"{key_sql(name, 'fail') if strict else key_sql(name, 'null')} AS uid"
        return "CAST(uid AS BIGINT) AS uid"
    if name in REQUIRED_DATES or name in OPTIONAL_DATES or name in ARRAY_FIELDS:
        return f"CAST({_q(name)} AS {target}) AS {_q(name)}"
    return f"nullif({_q(name)}, '') AS {_q(name)}"


def conform_schema(df: DataFrame, keep: list[str] = (), strict: bool = True) -> DataFrame:
    """Project onto the 43 typed target columns, plus the ``keep`` columns in front.

    uid becomes BIGINT; one that is no id, blank and NULL included, fails the job, or without
    ``strict`` becomes NULL. The five dates become timestamps, lists are
    copied and other text keeps its exact value except that '' becomes NULL. Absent columns are
    NULL and columns the target does not know are dropped. The projection is one list of SQL
    expressions, which keeps building the plan cheap.
    """
    present = set(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    text_dates = {n: n for n in REQUIRED_DATES + OPTIONAL_DATES
                  if n in present and isinstance(types[n], StringType)}
    df = with_dates(df, text_dates)
    exprs = [_q(k) for k in keep] + [_conformed_sql(n, present, types, strict) for n in RECORD_FIELDS]
    return df.selectExpr(*exprs)


def quarantine(df: DataFrame, keys: list[str], order: list[str],
               keep: list[str] = ()) -> DataFrame:
    """The last versions that a clean batch drops, with the failing dates as ``reason``."""
    last = with_dates(keep_last(df, keys, order), {f"_ok_{c}": c for c in REQUIRED_DATES})
    failed = [F.when(F.col(f"_ok_{c}").isNull(), F.lit(c)) for c in REQUIRED_DATES]
    reason = F.concat_ws(",", *failed)
    return (last.withColumn("reason", reason).where(F.col("reason") != "")
            .select(*keep, "uid", "reason", *REQUIRED_DATES))


def blank_text_to_null(df: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Every top-level text column with '' turned into NULL; list columns are left out."""
    text = [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in keep]
    return df.select(*keep, *[blank_to_null(c).alias(c) for c in text])
