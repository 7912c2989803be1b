"""Each job's result equals its DuckDB reference SQL over the same tables."""

import duckdb
import pytest

from briskload.plans import archive, exports, feed, loads, reference_sql as sql, search
from tests.compare import same_rows

TABLES = ["record_feed", "lookup_archive", "summary_snapshot", "flat_exports", "column_checks"]

CASES = {
    "parse_dates": (feed.parse_dates, sql.PARSE_DATES_SQL),
    "parse_dates_or_keep": (feed.parse_dates_or_keep, sql.PARSE_DATES_OR_KEEP_SQL),
    "conform_schema": (feed.conform_schema_job, sql.CONFORM_SCHEMA_SQL),
    "blank_to_null": (feed.blank_to_null, sql.BLANK_TO_NULL_SQL),
    "keep_last": (feed.keep_last_job, sql.KEEP_LAST_SQL),
    "drop_incomplete": (feed.drop_incomplete, sql.DROP_INCOMPLETE_SQL),
    "filter_window": (feed.filter_window, sql.FILTER_WINDOW_SQL),
    "filter_term": (feed.filter_term, sql.FILTER_TERM_SQL),
    "assign_runs": (feed.assign_runs, sql.ASSIGN_RUNS_SQL),
    "null_check": (feed.null_check, sql.NULL_CHECK_SQL),
    "unique_check": (feed.unique_check, sql.UNIQUE_CHECK_SQL),
    "quality_gate": (feed.quality_gate, sql.QUALITY_GATE_SQL),
    "late_arrivals": (feed.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "duplicate_deliveries": (feed.duplicate_deliveries, sql.DUPLICATE_DELIVERIES_SQL),
    "most_revised_articles": (feed.most_revised_articles, sql.MOST_REVISED_ARTICLES_SQL),
    "dedup_counts": (feed.dedup_counts, sql.DEDUP_COUNTS_SQL),
    "optional_date_report": (feed.optional_date_report, sql.OPTIONAL_DATE_REPORT_SQL),
    "date_precision_profile": (feed.date_precision_profile, sql.DATE_PRECISION_PROFILE_SQL),
    "journal_daily_loads": (feed.journal_daily_loads, sql.JOURNAL_DAILY_LOADS_SQL),
    "quarantine_invalid": (feed.quarantine_invalid, sql.QUARANTINE_INVALID_SQL),
    "match_count": (search.match_count, sql.MATCH_COUNT_SQL),
    "cap_results": (search.cap_results, sql.CAP_RESULTS_SQL),
    "batch_ids": (search.batch_ids, sql.BATCH_IDS_SQL),
    "parse_search": (search.parse_search, sql.PARSE_SEARCH_SQL),
    "lookup_records": (search.lookup_records, sql.LOOKUP_RECORDS_SQL),
    "read_days": (exports.read_days, sql.READ_DAYS_SQL),
    "batch_row_count": (exports.batch_row_count, sql.BATCH_ROW_COUNT_SQL),
    "rows_per_key": (exports.rows_per_key, sql.ROWS_PER_KEY_SQL),
    "union_keys": (exports.union_keys, sql.UNION_KEYS_SQL),
    "distinct_uid_audit": (exports.distinct_uid_audit, sql.DISTINCT_UID_AUDIT_SQL),
    "preview": (exports.preview, sql.PREVIEW_SQL),
    "target_freshness": (loads.target_freshness, sql.TARGET_FRESHNESS_SQL),
    "merge_updates": (loads.merge_updates, sql.MERGE_UPDATES_SQL),
    "merge_inserts": (loads.merge_inserts, sql.MERGE_INSERTS_SQL),
    "upsert": (loads.upsert, sql.UPSERT_SQL),
    "replace_staging": (loads.replace_staging, sql.REPLACE_STAGING_SQL),
    "append_rows": (loads.append_rows, sql.APPEND_ROWS_SQL),
    "daily_load": (loads.daily_load, sql.DAILY_LOAD_SQL),
    "backfill": (loads.backfill, sql.BACKFILL_SQL),
    "reconcile_counts": (loads.reconcile_counts, sql.RECONCILE_COUNTS_SQL),
    "snapshot_changes": (loads.snapshot_changes, sql.SNAPSHOT_CHANGES_SQL),
    "daily_search_load": (loads.daily_search_load, sql.DAILY_SEARCH_LOAD_SQL),
    "search_backfill": (loads.search_backfill, sql.SEARCH_BACKFILL_SQL),
    "explode_envelope": (archive.explode_envelope, sql.EXPLODE_ENVELOPE_SQL),
    "distinct_key_count": (archive.distinct_key_count, sql.DISTINCT_KEY_COUNT_SQL),
    "schema_drift": (archive.schema_drift, sql.SCHEMA_DRIFT_SQL),
    "archive_inventory": (archive.archive_inventory, sql.ARCHIVE_INVENTORY_SQL),
    "window_bounds": (archive.window_bounds, sql.WINDOW_BOUNDS_SQL),
    "read_raw": (archive.read_raw, sql.READ_RAW_SQL),
    "clean_batch": (archive.clean_batch, sql.CLEAN_BATCH_SQL),
    "daily_load_from_archive": (archive.daily_load_from_archive, sql.DAILY_LOAD_FROM_ARCHIVE_SQL),
    "backfill_from_archive": (archive.backfill_from_archive, sql.BACKFILL_FROM_ARCHIVE_SQL),
    "route_equivalence": (archive.route_equivalence, sql.ROUTE_EQUIVALENCE_SQL),
    "nested_to_text": (loads.nested_to_text, sql.NESTED_TO_TEXT_SQL),
    "export_daily_csv": (archive.export_daily_csv, sql.EXPORT_DAILY_CSV_SQL),
    "archive_raw": (archive.archive_raw, sql.ARCHIVE_RAW_SQL),
    "concat_batches": (archive.concat_batches, sql.CONCAT_BATCHES_SQL),
    "build_requests": (search.build_requests, sql.BUILD_REQUESTS_SQL),
    "audit_vs_target": (exports.audit_vs_target, sql.AUDIT_VS_TARGET_SQL),
    "target_quality": (loads.target_quality, sql.TARGET_QUALITY_SQL),
}


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(name, spark, small, duck):
    job, query = CASES[name]
    got = job(spark, small)
    expected = duck.execute(query).fetchall()
    a, b = same_rows(got.collect(), expected)
    assert len(a) == len(b)
    assert a == b
