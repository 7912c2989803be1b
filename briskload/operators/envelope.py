"""Flattening archived lookup responses into record entries.

A response body is a JSON object whose ``result`` member maps ids to records, next to an index
member ``uids``. One id can occur twice in one result, and both entries matter for arrival order.
``from_json`` keeps repeated members of a map, in written order, as long as nothing looks them up by
key, so the map is only ever read as its list of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briskload.schema import RAW_RECORD, RECORD_FIELDS

INDEX_KEY = "uids"

# Brackets around the body make text after the response object a syntax error.
_MEMBERS = """map_entries(coalesce(
    CASE WHEN rtrim(' \n\r\t', {body}) LIKE '%}}'
         THEN try_element_at(from_json(concat('[', {body}, ']'), 'array<struct<result: map<string, string>>>'), 1).result END,
    raise_error(concat('response is not a JSON object with a result object: ', coalesce(left({body}, 80), 'NULL')))))"""


def members(body: str) -> Column:
    """The members (key, value) of a response's result in written order, values as JSON text.

    A body that is no valid JSON object, or has no result object, fails the job.
    """
    return F.expr(_MEMBERS.format(body=body))


def spread(archive: DataFrame) -> DataFrame:
    """Spread bodies over the cluster when the scan yields fewer partitions than cores.

    A large archive spans many files and keeps its partitions; a few large files would
    otherwise leave the JSON parsing on a handful of tasks.
    """
    cores = archive.sparkSession.sparkContext.defaultParallelism
    if archive.rdd.getNumPartitions() < cores:
        return archive.repartition(cores)
    return archive


def envelope_entries(archive: DataFrame, keep: list[str] = ("ds", "chunk_no")) -> DataFrame:
    """One row per record member of every body, in written order.

    Columns: ``keep``, ``entry_pos`` (0-based among the record members), ``entry_key`` and
    ``entry_json`` (the record's JSON text).
    """
    records = F.filter(members("body"), lambda m: m["key"] != INDEX_KEY)
    return spread(archive).select(*keep, F.posexplode(records).alias("entry_pos", "_e")).select(
        *keep, "entry_pos", F.col("_e.key").alias("entry_key"), F.col("_e.value").alias("entry_json"))


def envelope_index(archive: DataFrame, keep: list[str] = ("ds", "chunk_no")) -> DataFrame:
    """Per body: ``keep``, the index list ``listed_uids`` and the record entries' uids in order."""
    split = spread(archive).select(*keep, "fetched_at", members("body").alias("_m"))
    index = F.element_at(F.filter("_m", lambda m: m["key"] == INDEX_KEY), -1)["value"]
    records = F.filter("_m", lambda m: m["key"] != INDEX_KEY)
    return split.select(
        *keep, "fetched_at", F.from_json(F.when(F.exists("_m", lambda m: m["key"] == INDEX_KEY), index), "array<string>").alias("listed_uids"),
        F.transform(records, lambda m: F.get_json_object(m["value"], "$.uid")).alias("entry_uids"))


def has_member(json_col: str, name: str) -> F.Column:
    return F.array_contains(F.json_object_keys(F.col(json_col)), name)


def parse_entries(entries: DataFrame, keep: list[str]) -> DataFrame:
    """The 43 raw record fields of each entry, read by name from its JSON text."""
    rec = F.from_json(F.col("entry_json"), RAW_RECORD)
    return entries.select(*keep, rec.alias("_r")).select(
        *keep, *[F.col(f"_r.{f}").alias(f) for f in RECORD_FIELDS])
