"""Daily runs into a lasting target build on each other, as a backfill of the same days does."""

from briskload.__main__ import main
from briskload.plans import archive, loads
from briskload.plans.loads import target_folders
from briskload.schema import TARGET_COLUMNS


def test_daily_runs_into_one_target_equal_a_backfill(spark, small, tmp_path):
    target = str(tmp_path / "summary")
    for ds in ("2024-03-10", "2024-03-11", "2024-03-12"):
        main(["daily", "--tables", small, "--target", target, "--ds", ds])
    _, store = target_folders(spark, "unused", target)
    assert len(store.versions(spark)) == 3
    got = sorted(map(repr, store.read(spark).select(*TARGET_COLUMNS).collect()))
    whole = loads.backfill(spark, small, "2024-03-10", "2024-03-12")
    assert got == sorted(map(repr, whole.collect()))


def test_backfill_command_on_the_archive_route(spark, small, tmp_path):
    result = main(["backfill", "--tables", small, "--target", str(tmp_path / "t"),
                   "--route", "archive"])
    assert result["rows"] == archive.backfill_from_archive(spark, small).count()
