"""The search route: select ids by term and window, cap them, batch them and look them up.

A run's matches are the distinct integer uids with a feed row in its window whose title holds
the term as a whole word. Runs keep at most ``cap`` ids in uid order; a capped id list is at
most ``cap`` rows per run, which bounds everything that follows (batches, responses, lookups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from briskload.functions.text import contains_word, to_key
from briskload.operators.window import assign_runs, feed_run_range, as_date, run_calendar
from briskload.operators.window import window_bounds as bounds_of
from briskload.plans.batches import stage_layout
from briskload.schema import RAW_RECORD
from briskload.sources.tables import FEED, read_table

DEFAULT_TERM = "covid"
# The lookup service returns at most this many ids per search.
DEFAULT_CAP = 10_000
# Ids per lookup request.
BATCH_SIZE = 100
# Ids of a run are numbered within ranges of so many possible ids.
ID_RANGE = 10_000
# Public E-utilities endpoint the search and lookup URLs are built on.
DEFAULT_BASE = "https://eutils.ncbi.nlm.nih.gov/entrez/eutils/"
DEFAULT_DB = "pubmed"
# Capped id lists at most this long are broadcast to the lookup join.
BROADCAST_IDS = 2_000_000


def _range(feed: DataFrame, start, end):
    lo, hi = feed_run_range(feed)
    return (as_date(start) if start is not None else lo), (as_date(end) if end is not None else hi)


def matching_ids(feed: DataFrame, start, end, term: str = DEFAULT_TERM) -> DataFrame:
    """Distinct (ds, uid BIGINT) of runs in [start, end] whose window has a matching row."""
    rows = assign_runs(feed.select("uid", "mdat", "title"), start, end)
    hits = rows.where(contains_word("title", term))
    return hits.select("ds", to_key("uid").alias("uid")).distinct()


def numbered_ids(ids: DataFrame) -> DataFrame:
    """All ids of each run in uid order, with 0-based ``pos``.

    Ids are numbered within uid ranges, which hold a bounded number of distinct ids, and moved on by
    the size of the ranges before; so no task sorts a whole run.
    """
    part = F.floor(F.col("uid") / ID_RANGE).alias("_part")
    sizes = ids.groupBy("ds", part).agg(F.count("*").alias("_size"))
    before = Window.partitionBy("ds").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("ds", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("ds", "_part").orderBy("uid"))
    return (ids.select("ds", "uid", part).withColumn("_n", own).join(starts, ["ds", "_part"])
            .select("ds", (F.col("_start") + F.col("_n") - 1).cast("int").alias("pos"), "uid"))


def capped_ids(ids: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """The first ``cap`` ids of each run in uid order, with 0-based ``pos``; all of them if it is None.

    The row-number filter lets Spark keep only ``cap`` rows per run and input partition
    before the shuffle (WindowGroupLimit), so a run with many matches never lands whole in one
    task. Spark applies that limit only up to a threshold, which is raised to the cap here.
    """
    if cap is None:
        return numbered_ids(ids)
    session = ids.sparkSession
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(session.conf.get(key, "1000")) < cap:
        session.conf.set(key, str(cap))
    w = Window.partitionBy("ds").orderBy("uid")
    ranked = ids.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= cap)
    return ranked.select("ds", (F.col("_n") - 1).cast("int").alias("pos"), "uid")


def id_batches(capped: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Consecutive groups of ``size`` ids per run, joined by commas in pos order."""
    grouped = capped.groupBy("ds", F.floor(F.col("pos") / size).cast("int").alias("batch_no"))
    ordered = F.array_sort(F.collect_list(F.struct("pos", "uid")))
    return grouped.agg(ordered.alias("_ids")).select(
        "ds", "batch_no", F.size("_ids").cast("int").alias("n_ids"),
        F.array_join(F.transform("_ids", lambda x: x["uid"].cast("string")), ",").alias("ids"))


def lookup(feed: DataFrame, capped: DataFrame, bounded_rows: int | None = None) -> DataFrame:
    """The current record of each capped id: its version with the greatest seq before ``ds``.

    Versions are first reduced to the greatest seq per (uid, mdat), so any id brings at most
    one row per modification day to the join, however many versions it has.
    """
    versions = feed.select("seq", "mdat", to_key("uid").alias("_key"))
    per_day = versions.groupBy("_key", "mdat").agg(F.max("seq").alias("seq"))
    ids = capped.select("ds", "pos", F.col("uid").alias("_key"))
    if bounded_rows is not None and bounded_rows <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    cand = per_day.join(ids, "_key").where(F.col("mdat") < F.col("ds"))
    best = cand.groupBy("ds", "pos").agg(F.max("seq").alias("seq"))
    if bounded_rows is not None and bounded_rows <= BROADCAST_IDS:
        best = F.broadcast(best)
    records = feed.select("seq", *RAW_RECORD.fieldNames())
    found = records.join(best, "seq").dropDuplicates(["ds", "pos"])
    return found.select("ds", "pos", "seq", *RAW_RECORD.fieldNames())


def search_batches(feed: DataFrame, start, end, term: str = DEFAULT_TERM,
                   cap: int | None = DEFAULT_CAP) -> DataFrame:
    """The full search route per run: capped matches, their records, cleaned and typed."""
    capped = capped_ids(matching_ids(feed, start, end, term), cap)
    days = (as_date(end) - as_date(start)).days + 1
    return stage_layout(lookup(feed, capped, bounded_rows=cap and cap * days))


def match_count(spark: SparkSession, root: str, start=None, end=None, term: str = DEFAULT_TERM,
                cap: int = DEFAULT_CAP) -> DataFrame:
    """Per run: matching ids before the cap, and whether the cap truncates them."""
    feed = read_table(spark, root, FEED)
    start, end = _range(feed, start, end)
    per = matching_ids(feed, start, end, term).groupBy("ds").agg(F.count("*").alias("matches"))
    cal = run_calendar(spark, start, end)
    out = cal.join(per, "ds", "left").select(
        "ds", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))
    return out.withColumn("truncated", F.col("matches") > F.lit(cap))


def cap_results(spark: SparkSession, root: str, start=None, end=None, term: str = DEFAULT_TERM,
                cap: int = DEFAULT_CAP) -> DataFrame:
    """Per run, at most ``cap`` matching ids in uid order, with their rank."""
    feed = read_table(spark, root, FEED)
    start, end = _range(feed, start, end)
    return capped_ids(matching_ids(feed, start, end, term), cap)


def batch_ids(spark: SparkSession, root: str, start=None, end=None, term: str = DEFAULT_TERM,
              cap: int = DEFAULT_CAP) -> DataFrame:
    """Each run's capped ids cut into lookup batches of 100, joined by commas."""
    return id_batches(cap_results(spark, root, start, end, term, cap))


def search_responses(spark: SparkSession, root: str, start=None, end=None,
                     term: str = DEFAULT_TERM, cap: int = DEFAULT_CAP) -> DataFrame:
    """Stand-in search responses per run, as the search service writes them: JSON text."""
    counts = match_count(spark, root, start, end, term, cap)
    capped = cap_results(spark, root, start, end, term, cap)
    # A run's id list is capped, so collecting it per run is bounded by ``cap``.
    lists = capped.groupBy("ds").agg(F.array_sort(F.collect_list(F.struct("pos", "uid")))
                                     .alias("_ids"))
    joined = counts.join(lists, "ds", "left")
    idlist = F.coalesce(F.transform("_ids", lambda x: x["uid"].cast("string")),
                        F.array().cast("array<string>"))
    body = F.to_json(F.struct(F.struct(F.col("matches").cast("string").alias("count"),
                                       idlist.alias("idlist")).alias("esearchresult")))
    return joined.select("ds", body.alias("body"))


def parse_search_responses(responses: DataFrame) -> DataFrame:
    """Count and ordered ids of search responses; a response without esearchresult fails."""
    parsed = F.from_json("body", "esearchresult struct<count: string, idlist: array<string>>")
    res = responses.select("ds", parsed["esearchresult"].alias("r"))
    checked = res.select("ds", F.when(F.col("r").isNull(),
                                      F.raise_error(F.lit("search response has no esearchresult")))
                         .otherwise(F.col("r")).alias("r"))
    return checked.select("ds", F.col("r.count").cast("bigint").alias("count"),
                          F.posexplode("r.idlist").alias("pos", "_uid")).select(
        "ds", "count", F.col("pos").cast("int"), F.col("_uid").cast("bigint").alias("uid"))


def parse_search(spark: SparkSession, root: str) -> DataFrame:
    """Match count and ordered id list parsed back from each run's search response."""
    return parse_search_responses(search_responses(spark, root))


def build_requests(spark: SparkSession, root: str, base: str = DEFAULT_BASE,
                   db: str = DEFAULT_DB, term: str = DEFAULT_TERM,
                   cap: int = DEFAULT_CAP) -> DataFrame:
    """Each run's search URL and one lookup URL per id batch."""
    batches = batch_ids(spark, root, term=term, cap=cap)
    runs = bounds_of(batches.select("ds").distinct())
    search = runs.select(
        "ds", F.lit("search").alias("kind"), F.lit(None).cast("int").alias("batch_no"),
        F.concat(F.lit(f"{base}esearch.fcgi?db="), F.lit(db), F.lit("&term="),
                 F.url_encode(F.lit(term)), F.lit("&mindate="), F.col("mindate"),
                 F.lit("&maxdate="), F.col("maxdate"),
                 F.lit(f"&datetype=mdat&retmax={cap}&retmode=json")).alias("url"))
    lookups = batches.select(
        "ds", F.lit("lookup").alias("kind"), "batch_no",
        F.concat(F.lit(f"{base}esummary.fcgi?db="), F.lit(db), F.lit("&id="), F.col("ids"),
                 F.lit("&retmax=10000&retmode=json")).alias("url"))
    return search.unionByName(lookups)


def lookup_records(spark: SparkSession, root: str, term: str = DEFAULT_TERM,
                   cap: int = DEFAULT_CAP) -> DataFrame:
    """The full current record of each capped id of every run, with the id's position."""
    feed = read_table(spark, root, FEED)
    start, end = _range(feed, None, None)
    capped = capped_ids(matching_ids(feed, start, end, term), cap)
    days = (end - start).days + 1
    return lookup(feed, capped, bounded_rows=cap * days)
