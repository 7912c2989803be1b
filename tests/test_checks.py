import os

from pyspark.sql import functions as F

from briskload.operators.checks import observed, read_rules
from briskload.plans.feed import quarantine_invalid


def test_a_spec_may_hold_any_number_of_rules(spark):
    checks = spark.range(12_000).select(F.col("id").alias("check_id"), F.lit("uid").alias("column_name"),
                                        F.lit("null_check").alias("check_name"), F.lit(0).alias("equal_to"),
                                        F.lit(None).cast("double").alias("tolerance"))
    batch = spark.createDataFrame([(1,), (None,)], "uid int")
    found = observed(batch, read_rules(checks, ["uid"]))
    assert found.where("observed = 1 AND batch_rows = 2").count() == 12_000


def test_a_feed_without_invalid_rows_has_an_empty_quarantine(spark, small, tmp_path):
    feed = spark.read.parquet(os.path.join(small, "record_feed.parquet"))
    clean = feed.withColumns({c: F.lit("2024/03/05 00:00") for c in ("pubdate", "epubdate", "sortpubdate")})
    clean.write.parquet(str(tmp_path / "record_feed.parquet"))
    assert quarantine_invalid(spark, str(tmp_path)).count() == 0
