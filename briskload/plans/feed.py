"""Jobs over the record feed: parsing, conforming, windows, checks and feed reports.

The feed holds one row per delivered version; a redelivered row repeats its ``seq`` and is a
copy, so jobs that count versions first keep one row per ``seq``. Jobs project the columns they
need before deduplicating, so the scan reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from briskload.functions.dates import with_dates
from briskload.functions.text import contains_word
from briskload.operators import checks as checks_op
from briskload.operators.clean import blank_text_to_null, conform_schema, keep_last, quarantine
from briskload.operators.window import (
    as_date,
    assign_runs as assign_runs_op,
    day_start,
    feed_run_range,
    filter_window as filter_window_op,
    latest_run,
    run_calendar,
)
from briskload.plans.batches import feed_batches, feed_last_versions
from briskload.schema import OPTIONAL_DATES, RAW_RECORD, REQUIRED_DATES
from briskload.sources.store import new_folder
from briskload.sources.tables import CHECKS, FEED, read_table

DEFAULT_TERM = "covid"
FEED_COLUMNS = ["seq", "received_at", "mdat"] + RAW_RECORD.fieldNames()


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED)


def versions(feed: DataFrame, cols: list[str]) -> DataFrame:
    """One row per distinct ``seq`` with ``cols``: redelivered copies count once."""
    wanted = ["seq"] + [c for c in cols if c != "seq"]
    return feed.select(*wanted).dropDuplicates(["seq"])


def _runs(feed: DataFrame, start, end):
    lo, hi = feed_run_range(feed)
    return (as_date(start) if start is not None else lo), (as_date(end) if end is not None else hi)


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """The three required publication dates of every version, parsed; bad values NULL."""
    v = versions(_feed(spark, root), REQUIRED_DATES)
    return with_dates(v, {c: c for c in REQUIRED_DATES}).select("seq", *REQUIRED_DATES)


def parse_dates_or_keep(spark: SparkSession, root: str) -> DataFrame:
    """srcdate and docdate parsed per value, text that does not parse kept beside the date."""
    v = versions(_feed(spark, root), OPTIONAL_DATES)
    out = with_dates(v, {f"_{c}": c for c in OPTIONAL_DATES},
                     unparsed={f"{c}_unparsed": c for c in OPTIONAL_DATES})
    cols = []
    for c in OPTIONAL_DATES:
        cols += [F.col(f"_{c}").alias(c), F.col(f"{c}_unparsed")]
    return out.select("seq", *cols)


def conformed_versions(feed: DataFrame, keep: list[str] = ("seq",)) -> DataFrame:
    v = versions(feed, FEED_COLUMNS)
    return conform_schema(v, keep=list(keep))


def conform_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version projected onto the 43 typed target columns, with its seq."""
    return conformed_versions(_feed(spark, root))


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Every top-level text column of the feed with '' turned into NULL, per version."""
    v = versions(_feed(spark, root), FEED_COLUMNS)
    return blank_text_to_null(v, keep=["seq"])


def keep_last_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest arriving version of each uid over the whole feed, all columns unchanged."""
    feed = _feed(spark, root)
    return keep_last(feed, ["uid"], ["seq"]).select(*FEED_COLUMNS)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose pubdate, epubdate and sortpubdate all parse, with those dates."""
    v = versions(_feed(spark, root), ["uid"] + REQUIRED_DATES)
    parsed = with_dates(v, {c: c for c in REQUIRED_DATES})
    return parsed.dropna(how="any", subset=REQUIRED_DATES).select("seq", "uid", *REQUIRED_DATES)


def filter_window(spark: SparkSession, root: str, ds=None) -> DataFrame:
    """Feed rows modified in the two days before run ``ds`` (default: the latest run)."""
    feed = _feed(spark, root)
    ds = as_date(ds) if ds is not None else latest_run(feed)
    return filter_window_op(feed, ds).select("seq", "uid", "mdat")


def filter_term(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Feed rows whose title holds ``term`` as a whole word, case ignored."""
    feed = _feed(spark, root)
    return feed.where(contains_word("title", term)).select("seq", "uid")


def assign_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each version paired with the two daily runs whose window holds its mdat."""
    v = versions(_feed(spark, root), ["uid", "mdat"])
    return assign_runs_op(v).select("seq", "uid", "mdat", "ds")


def null_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the key and the three required dates over the conformed versions."""
    conf = conformed_versions(_feed(spark, root))
    cols = ["uid"] + REQUIRED_DATES
    row = conf.agg(*[checks_op.null_count(c).cast("bigint").alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return row.select(F.expr(f"stack({len(cols)}, {pairs}) as (column_name, null_count)"))


def unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Per mdat: rows, NULL keys and surplus copies of non-NULL uids, over conformed versions."""
    conf = conformed_versions(_feed(spark, root), keep=["seq", "mdat"])
    return conf.groupBy("mdat").agg(
        F.count("*").alias("rows"),
        checks_op.null_count("uid").cast("bigint").alias("null_keys"),
        checks_op.surplus_count("uid").cast("bigint").alias("surplus"))


def quality_gate(spark: SparkSession, root: str, ds=None) -> DataFrame:
    """The column checks evaluated on run ``ds``'s window rows, conformed, before dedup."""
    feed = _feed(spark, root)
    ds = as_date(ds) if ds is not None else latest_run(feed)
    batch = conform_schema(filter_window_op(feed, ds))
    return checks_op.evaluate(batch, read_table(spark, root, CHECKS))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Versions received after the last run covering their mdat had started."""
    v = versions(_feed(spark, root), ["uid", "mdat", "received_at"])
    start = day_start(F.col("mdat"), 2)
    late = v.where(F.col("received_at") >= start)
    return late.select("seq", "uid", "mdat", "received_at",
                       F.datediff(F.to_date("received_at"), F.date_add("mdat", 2))
                       .cast("int").alias("days_late"))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Sequence numbers delivered more than once, and whether the copies are identical.

    Copies are compared whole through a distinct count of the row struct, which Spark
    pre-aggregates per (seq, row) on the map side.
    """
    feed = _feed(spark, root)
    row = F.struct(*[F.col(c) for c in FEED_COLUMNS])
    grouped = feed.groupBy("seq").agg(
        F.min("uid").alias("uid"), F.count("*").alias("copies"),
        F.count_distinct(row).alias("_variants"))
    return grouped.where(F.col("copies") > 1).select(
        "seq", "uid", "copies", (F.col("_variants") == 1).alias("identical"))


def most_revised_articles(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` uids with the most versions, ties broken by uid."""
    v = versions(_feed(spark, root), ["uid", "mdat"])
    per = v.groupBy("uid").agg(
        F.count("*").alias("versions"), F.min("mdat").alias("first_mdat"),
        F.max("mdat").alias("last_mdat"), F.count_distinct("mdat").alias("days"))
    top = per.orderBy(F.col("versions").desc(), F.col("uid").asc()).limit(k)
    # The top-k list holds k rows, so numbering it in one window is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("versions").desc(), F.col("uid").asc()))
    return top.select(rank.cast("int").alias("rank"), "uid", "versions", "first_mdat",
                      "last_mdat", "days")


def dedup_counts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per run: window rows, rows after removing copies, and ids after keeping one version."""
    feed = _feed(spark, root)
    start, end = _runs(feed, start, end)
    rows = assign_runs_op(feed.select("seq", "uid", "mdat"), start, end)
    per = rows.groupBy("ds").agg(
        F.count("*").alias("rows"), F.count_distinct("seq").alias("distinct_rows"),
        (F.count_distinct("uid") + F.max(F.col("uid").isNull().cast("int"))).alias("after_dedup"))
    cal = run_calendar(spark, start, end)
    return cal.join(per, "ds", "left").select(
        "ds", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                for c in ("rows", "distinct_rows", "after_dedup")])


# Relative standard deviation asked of the distinct-count sketch: well inside a 5% bound.
APPROX_RSD = 0.01


def approx_distinct_uids(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Sketch-based distinct uid counts per run window, plus one row (ds NULL) for the feed."""
    feed = _feed(spark, root)
    start, end = _runs(feed, start, end)
    rows = assign_runs_op(feed.select("uid", "mdat"), start, end)
    per = rows.groupBy("ds").agg(F.approx_count_distinct("uid", APPROX_RSD).alias("estimate"))
    cal = run_calendar(spark, start, end)
    runs = cal.join(per, "ds", "left").select(
        "ds", F.coalesce("estimate", F.lit(0)).cast("double").alias("estimate"))
    overall = feed.agg(F.approx_count_distinct("uid", APPROX_RSD).cast("double").alias("estimate"))
    return runs.unionByName(overall.select(F.lit(None).cast("date").alias("ds"), "estimate"))


def optional_date_report(spark: SparkSession, root: str) -> DataFrame:
    """Texts of srcdate and docdate that do not parse, with how many versions carry each."""
    kept = parse_dates_or_keep(spark, root)
    pairs = ", ".join(f"'{c}', {c}_unparsed" for c in OPTIONAL_DATES)
    long = kept.select(F.expr(f"stack({len(OPTIONAL_DATES)}, {pairs}) as (column_name, text)"))
    return long.where(F.col("text").isNotNull()).groupBy("column_name", "text").agg(
        F.count("*").alias("rows"))


def date_precision_profile(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per run: how many last versions date their publication to the day, month, year or not."""
    feed = _feed(spark, root)
    start, end = _runs(feed, start, end)
    last = feed_last_versions(feed.select("seq", "uid", "mdat", "pubdate"), start, end)
    classed = with_dates(last, {}, precision={"precision": "pubdate"})
    return classed.groupBy("ds", "precision").agg(F.count("*").alias("rows"))


def journal_daily_loads(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per run and journal: rows each daily load stages and how many carry an e-pub date.

    The grouping pre-aggregates on the map side, so the journal that holds a large share of
    all records costs one partial row per input partition.
    """
    feed = _feed(spark, root)
    start, end = _runs(feed, start, end)
    staged = feed_batches(feed, start, end)
    return staged.groupBy("ds", "nlmuniqueid").agg(
        F.count("*").alias("staged"),
        F.count_if(F.col("epubdate").isNotNull()).cast("bigint").alias("with_epub"))


def quarantine_invalid(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per run, the last versions a daily load drops, with the dates that failed.

    The quarantine is written per run date (``ds=`` folders) and read back.
    """
    feed = _feed(spark, root)
    start, end = _runs(feed, start, end)
    rows = assign_runs_op(feed.select("seq", "uid", "mdat", *REQUIRED_DATES), start, end)
    out = quarantine(rows, ["ds", "uid"], ["seq"], keep=["ds", "seq"])
    path = f"{new_folder(spark, 'quarantine')}/quarantine"
    out.write.partitionBy("ds").mode("errorifexists").parquet(path)
    back = spark.read.schema(out.schema).parquet(path)  # without a row there is no file to tell it
    return back.select(F.col("ds").cast("date").alias("ds"), "seq", "uid", "reason",
                       *REQUIRED_DATES)
