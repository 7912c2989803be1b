"""The stream loads equal their batch equivalents and survive a restart."""

import datetime as dt

import duckdb

from briskload.plans import archive, loads
from briskload.plans.archive import archive_days
from briskload.plans.loads import read_target
from briskload.schema import TARGET_COLUMNS
from briskload.sources.archive import RawArchive
from briskload.sources.store import new_folder
from briskload.sources.tables import ARCHIVE, CHECKS, read_table
from briskload.streaming import jobs
from briskload.streaming.archive_stream import ArchiveStreamLoad


def rows(df):
    return sorted(map(repr, df.select(*TARGET_COLUMNS).collect()))


def test_feed_stream_equals_backfill(spark, small):
    assert rows(jobs.feed_stream_load(spark, small)) == rows(loads.backfill(spark, small))


def test_archive_stream_equals_replay(spark, small):
    assert rows(jobs.incremental_load(spark, small)) == rows(
        archive.backfill_from_archive(spark, small))


def test_archive_stream_resumes_out_of_order(spark, small):
    raw = read_table(spark, small, ARCHIVE)
    days = archive_days(raw)
    late, early = days[: len(days) // 2], days[len(days) // 2:]
    work = new_folder(spark, "restart-test")
    store = RawArchive(f"{work}/archive")
    job = ArchiveStreamLoad(spark, store.root, f"{work}/load", read_target(spark, small),
                            read_table(spark, small, CHECKS))
    store.write(spark, raw, early)
    job.run(f"{work}/checkpoint", days_per_trigger=3)
    store.write(spark, raw, late)
    first = rows(job.run(f"{work}/checkpoint", days_per_trigger=3))
    again = rows(job.run(f"{work}/checkpoint", days_per_trigger=3))
    assert first == again == rows(archive.backfill_from_archive(spark, small))


def test_stream_run_counts_are_exact(spark, small):
    got = sorted(tuple(r) for r in jobs.stream_run_counts(spark, small).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW record_feed AS SELECT * FROM read_parquet('{small}/record_feed.parquet')")
    expected = con.execute("""
        WITH r AS (SELECT CAST(unnest(range(min(mdat) + 1, max(mdat) + 3, INTERVAL 1 DAY)) AS DATE) AS ds
                   FROM record_feed)
        SELECT r.ds, count(DISTINCT f.seq), count(DISTINCT f.uid),
               count(DISTINCT CASE WHEN f.received_at >= CAST(r.ds AS TIMESTAMP) THEN f.seq END)
        FROM r LEFT JOIN record_feed f ON f.mdat BETWEEN r.ds - 2 AND r.ds - 1
        GROUP BY r.ds ORDER BY r.ds""").fetchall()
    assert got == sorted(tuple(x) for x in expected)
    assert got[0][0] == dt.date.fromisoformat(str(expected[0][0]))


def test_arrivals_have_one_file_a_day_however_scattered_the_feed_is(spark, small, tmp_path):
    feed = read_table(spark, small, "record_feed")
    feed.repartition(7).write.parquet(f"{tmp_path}/record_feed.parquet")
    schema = jobs.feed_arrivals(spark, str(tmp_path), f"{tmp_path}/arrivals")
    days = [d for d in (tmp_path / "arrivals").iterdir() if d.is_dir()]
    assert days and all(len(list(d.glob("*.parquet"))) == 1 for d in days)
    assert spark.read.schema(schema).parquet(f"{tmp_path}/arrivals").drop("arrival_day").exceptAll(feed).isEmpty()


def test_stream_stops_at_a_faulty_day_like_a_replay(spark, small):
    assert rows(jobs.incremental_load_failure(spark, small)) == rows(archive.backfill_from_archive(spark, small, table="faulty_archive"))


def test_stream_resumed_after_a_rerun_never_saw_the_replaced_day(spark, small, tmp_path):
    faulty, reruns = (read_table(spark, small, name) for name in ("faulty_archive", "archive_reruns"))
    mended = faulty.join(reruns.select("ds").distinct(), "ds", "left_anti").unionByName(reruns)
    for name, table in {"faulty_archive": mended, **{n: read_table(spark, small, n) for n in ("summary_snapshot", CHECKS)}}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows(jobs.resume_after_rerun(spark, small)) == rows(archive.backfill_from_archive(spark, str(tmp_path), table="faulty_archive"))
