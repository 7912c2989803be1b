"""Reference SQL for DuckDB: what the jobs return, stated independently of Spark.

Each constant is one SELECT over the tables registered as views under their names
(``record_feed``, ``lookup_archive``, ``summary_snapshot``, ``flat_exports``,
``column_checks``) and uses the same default parameters as the job: the latest run for daily
jobs, every run whose window holds a feed row for range jobs, every day for day sets. Tests run
them and compare with the Spark jobs. The date rule is written with DuckDB's strptime, so it
checks the Spark parser rather than repeating it.
"""

from __future__ import annotations

import json

from briskload.schema import ARRAY_FIELDS, ARRAY_TYPES, OPTIONAL_DATES, RECORD_FIELDS, REQUIRED_DATES


def _q(name: str) -> str:
    return f'"{name}"'


def sql_date(c: str) -> str:
    """The publication-date rule on text column ``c``."""
    t = f"trim({_q(c)})"
    shapes = [
        ("[0-9]{4} [A-Za-z]{3} [0-9]{1,2}", "%Y %b %d"),
        ("[0-9]{4} [A-Za-z]{3}", "%Y %b"),
        ("[0-9]{4}", "%Y"),
        ("[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}", "%Y/%m/%d %H:%M"),
        ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    ]
    ts = "CASE " + " ".join(
        f"WHEN regexp_full_match({t}, '{rx}') THEN try_strptime({t}, '{fmt}')"
        for rx, fmt in shapes) + " END"
    return f"(CASE WHEN year({ts}) BETWEEN 1677 AND 2262 THEN {ts} END)"


def sql_conformed(source: str = "") -> str:
    """The 43 typed target columns of raw record columns."""
    p = f"{source}." if source else ""
    cols = []
    for f in RECORD_FIELDS:
        if f == "uid":
            cols.append(f"CAST(nullif(trim({p}uid), '') AS BIGINT) AS uid")
        elif f in REQUIRED_DATES or f in OPTIONAL_DATES:
            cols.append(f"{sql_date(f)} AS {_q(f)}")
        elif f in ARRAY_FIELDS:
            cols.append(f"{p}{_q(f)} AS {_q(f)}")
        else:
            cols.append(f"nullif({p}{_q(f)}, '') AS {_q(f)}")
    return ",\n  ".join(cols)


ALL = ", ".join(_q(f) for f in RECORD_FIELDS)
VERSIONS = "(SELECT * FROM record_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1)"
RUN_RANGE = "(SELECT min(mdat) + 1 AS lo, max(mdat) + 2 AS hi FROM record_feed)"
LATEST_RUN = "(SELECT max(mdat) + 1 FROM record_feed)"
WORD = "(^|[^\\pL\\p{Nd}])covid([^\\pL\\p{Nd}]|$)"


def _feed_runs(cols: str = "*") -> str:
    """Feed rows paired with every run in the default range whose window holds them."""
    return f"""(SELECT f.{cols if cols != '*' else '*'}, d.ds FROM record_feed f
  JOIN (SELECT CAST(unnest(range(lo, hi + 1, INTERVAL 1 DAY)) AS DATE) AS ds FROM {RUN_RANGE})
    d ON f.mdat BETWEEN d.ds - 2 AND d.ds - 1)"""


CALENDAR = f"""(SELECT CAST(unnest(range(lo, hi + 1, INTERVAL 1 DAY)) AS DATE) AS ds
  FROM {RUN_RANGE})"""

STAGED_ALL_RUNS = f"""(SELECT * FROM (SELECT ds, {sql_conformed()} FROM
   (SELECT * FROM {_feed_runs()} QUALIFY row_number() OVER (PARTITION BY ds, uid ORDER BY seq DESC) = 1))
 WHERE pubdate IS NOT NULL AND epubdate IS NOT NULL AND sortpubdate IS NOT NULL)"""

STAGED_LATEST = f"""(SELECT * FROM (SELECT {LATEST_RUN} AS ds, {sql_conformed()} FROM
   (SELECT * FROM record_feed WHERE mdat BETWEEN {LATEST_RUN} - 2 AND {LATEST_RUN} - 1
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY seq DESC) = 1))
 WHERE pubdate IS NOT NULL AND epubdate IS NOT NULL AND sortpubdate IS NOT NULL)"""

PARSE_DATES_SQL = f"""SELECT seq, {', '.join(f'{sql_date(c)} AS {c}' for c in REQUIRED_DATES)}
FROM {VERSIONS}"""

PARSE_DATES_OR_KEEP_SQL = "SELECT seq, " + ", ".join(
    f"{sql_date(c)} AS {c}, CASE WHEN trim({c}) <> '' AND {sql_date(c)} IS NULL THEN {c} END "
    f"AS {c}_unparsed" for c in OPTIONAL_DATES) + f" FROM {VERSIONS}"

CONFORM_SCHEMA_SQL = f"SELECT seq, {sql_conformed()} FROM {VERSIONS}"

BLANK_TO_NULL_SQL = "SELECT seq, " + ", ".join(
    f"nullif({_q(f)}, '') AS {_q(f)}" for f in RECORD_FIELDS if f not in ARRAY_FIELDS
) + f" FROM {VERSIONS}"

KEEP_LAST_SQL = """SELECT * FROM record_feed
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY seq DESC) = 1"""

DROP_INCOMPLETE_SQL = f"""SELECT * FROM (SELECT seq, uid,
  {', '.join(f'{sql_date(c)} AS {c}' for c in REQUIRED_DATES)} FROM {VERSIONS})
WHERE pubdate IS NOT NULL AND epubdate IS NOT NULL AND sortpubdate IS NOT NULL"""

FILTER_WINDOW_SQL = f"""SELECT seq, uid, mdat FROM record_feed
WHERE mdat BETWEEN {LATEST_RUN} - 2 AND {LATEST_RUN} - 1"""

FILTER_TERM_SQL = f"""SELECT seq, uid FROM record_feed
WHERE regexp_matches(lower(title), '{WORD}')"""

ASSIGN_RUNS_SQL = f"""SELECT seq, uid, mdat, CAST(mdat + d AS DATE) AS ds
FROM {VERSIONS}, (VALUES (1), (2)) t(d)"""

NULL_CHECK_SQL = f"""WITH c AS (SELECT {sql_conformed()} FROM {VERSIONS})
SELECT 'uid' AS column_name, count(*) FILTER (WHERE uid IS NULL) AS null_count FROM c
UNION ALL SELECT 'pubdate', count(*) FILTER (WHERE pubdate IS NULL) FROM c
UNION ALL SELECT 'epubdate', count(*) FILTER (WHERE epubdate IS NULL) FROM c
UNION ALL SELECT 'sortpubdate', count(*) FILTER (WHERE sortpubdate IS NULL) FROM c"""

UNIQUE_CHECK_SQL = f"""WITH c AS (SELECT mdat, {sql_conformed()} FROM {VERSIONS})
SELECT mdat, count(*) AS rows, count(*) FILTER (WHERE uid IS NULL) AS null_keys,
       count(uid) - count(DISTINCT uid) AS surplus
FROM c GROUP BY mdat"""

QUALITY_GATE_SQL = f"""WITH b AS (SELECT {sql_conformed()} FROM record_feed
  WHERE mdat BETWEEN {LATEST_RUN} - 2 AND {LATEST_RUN} - 1),
m AS (
  SELECT 'uid' AS column_name, 'null_check' AS check_name, count(*) FILTER (WHERE uid IS NULL) AS observed FROM b
  UNION ALL SELECT 'uid', 'unique_check', count(uid) - count(DISTINCT uid) FROM b
  UNION ALL SELECT 'pubdate', 'null_check', count(*) FILTER (WHERE pubdate IS NULL) FROM b
  UNION ALL SELECT 'epubdate', 'null_check', count(*) FILTER (WHERE epubdate IS NULL) FROM b
  UNION ALL SELECT 'sortpubdate', 'null_check', count(*) FILTER (WHERE sortpubdate IS NULL) FROM b),
r AS (SELECT c.check_id, c.column_name, c.check_name, c.equal_to, c.tolerance, m.observed,
        abs(m.observed - c.equal_to) <= coalesce(c.tolerance, 0) * c.equal_to AS passed
      FROM column_checks c JOIN m USING (column_name, check_name))
SELECT *, bool_and(passed) OVER () AS gate_passed FROM r"""

LATE_ARRIVALS_SQL = f"""SELECT seq, uid, mdat, received_at,
  CAST(datediff('day', CAST(mdat + 2 AS TIMESTAMP), CAST(CAST(received_at AS DATE) AS TIMESTAMP)) AS INTEGER) AS days_late
FROM {VERSIONS} WHERE received_at >= CAST(mdat + 2 AS TIMESTAMP)"""

DUPLICATE_DELIVERIES_SQL = """SELECT seq, min(uid) AS uid, count(*) AS copies,
  count(DISTINCT f) = 1 AS identical
FROM record_feed f GROUP BY seq HAVING count(*) > 1"""

MOST_REVISED_ARTICLES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY versions DESC, uid) AS INTEGER) AS rank, *
FROM (SELECT uid, count(*) AS versions, min(mdat) AS first_mdat, max(mdat) AS last_mdat,
             count(DISTINCT mdat) AS days
      FROM {VERSIONS} GROUP BY uid ORDER BY versions DESC, uid LIMIT 20)"""

DEDUP_COUNTS_SQL = f"""SELECT c.ds, coalesce(r.rows, 0) AS rows, coalesce(r.distinct_rows, 0) AS distinct_rows,
  coalesce(r.after_dedup, 0) AS after_dedup
FROM {CALENDAR} c LEFT JOIN (
  SELECT ds, count(*) AS rows, count(DISTINCT seq) AS distinct_rows,
         count(DISTINCT uid) + max(CASE WHEN uid IS NULL THEN 1 ELSE 0 END) AS after_dedup
  FROM {_feed_runs()} GROUP BY ds) r USING (ds)"""

OPTIONAL_DATE_REPORT_SQL = f"""SELECT column_name, text, count(*) AS rows FROM (
  SELECT 'srcdate' AS column_name, srcdate AS text, {sql_date('srcdate')} AS d FROM {VERSIONS}
  UNION ALL SELECT 'docdate', docdate, {sql_date('docdate')} FROM {VERSIONS})
WHERE trim(text) <> '' AND d IS NULL GROUP BY column_name, text"""

DATE_PRECISION_PROFILE_SQL = f"""SELECT ds, precision, count(*) AS rows FROM (
  SELECT ds, CASE WHEN {sql_date('pubdate')} IS NULL THEN 'invalid'
                  WHEN regexp_full_match(trim(pubdate), '[0-9]{{4}}') THEN 'year'
                  WHEN regexp_full_match(trim(pubdate), '[0-9]{{4}} [A-Za-z]{{3}}') THEN 'month'
                  ELSE 'day' END AS precision
  FROM {_feed_runs()} QUALIFY row_number() OVER (PARTITION BY ds, uid ORDER BY seq DESC) = 1)
GROUP BY ds, precision"""

JOURNAL_DAILY_LOADS_SQL = f"""SELECT ds, nlmuniqueid, count(*) AS staged,
  count(*) FILTER (WHERE epubdate IS NOT NULL) AS with_epub
FROM {STAGED_ALL_RUNS} GROUP BY ds, nlmuniqueid"""

QUARANTINE_INVALID_SQL = f"""SELECT ds, seq, uid, concat_ws(',',
    CASE WHEN {sql_date('pubdate')} IS NULL THEN 'pubdate' END,
    CASE WHEN {sql_date('epubdate')} IS NULL THEN 'epubdate' END,
    CASE WHEN {sql_date('sortpubdate')} IS NULL THEN 'sortpubdate' END) AS reason,
  pubdate, epubdate, sortpubdate
FROM (SELECT * FROM {_feed_runs()} QUALIFY row_number() OVER (PARTITION BY ds, uid ORDER BY seq DESC) = 1)
WHERE {sql_date('pubdate')} IS NULL OR {sql_date('epubdate')} IS NULL OR {sql_date('sortpubdate')} IS NULL"""

MATCHES = f"""(SELECT DISTINCT ds, CAST(trim(uid) AS BIGINT) AS uid FROM {_feed_runs()}
  WHERE regexp_matches(lower(title), '{WORD}'))"""

MATCH_COUNT_SQL = f"""SELECT c.ds, coalesce(m.matches, 0) AS matches, coalesce(m.matches, 0) > 10000 AS truncated
FROM {CALENDAR} c LEFT JOIN (SELECT ds, count(*) AS matches FROM {MATCHES} GROUP BY ds) m USING (ds)"""

CAPPED = f"""(SELECT ds, CAST(row_number() OVER (PARTITION BY ds ORDER BY uid) - 1 AS INTEGER) AS pos, uid
  FROM {MATCHES} QUALIFY row_number() OVER (PARTITION BY ds ORDER BY uid) <= 10000)"""

CAP_RESULTS_SQL = f"SELECT ds, pos, uid FROM {CAPPED}"

BATCH_IDS_SQL = f"""SELECT ds, CAST(pos // 100 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS n_ids,
  string_agg(CAST(uid AS VARCHAR), ',' ORDER BY pos) AS ids
FROM {CAPPED} GROUP BY ds, pos // 100"""

PARSE_SEARCH_SQL = f"""SELECT c.ds, m.matches AS count, c.pos, c.uid
FROM {CAPPED} c JOIN (SELECT ds, count(*) AS matches FROM {MATCHES} GROUP BY ds) m USING (ds)"""

LOOKUP = f"""(SELECT c.ds, c.pos, f.* FROM {CAPPED} c JOIN {VERSIONS} f
   ON CAST(trim(f.uid) AS BIGINT) = c.uid AND f.mdat < c.ds
 QUALIFY row_number() OVER (PARTITION BY c.ds, c.pos ORDER BY f.seq DESC) = 1)"""

LOOKUP_RECORDS_SQL = f"SELECT ds, pos, seq, {ALL} FROM {LOOKUP}"

WINDOW_BOUNDS_SQL = """SELECT ds, strftime(ds - 2, '%Y/%m/%d') AS mindate, strftime(ds - 1, '%Y/%m/%d') AS maxdate
FROM (SELECT DISTINCT ds FROM lookup_archive)"""

READ_RAW_SQL = "SELECT ds, chunk_no, fetched_at, body FROM lookup_archive"

READ_DAYS_SQL = "SELECT * FROM flat_exports"

BATCH_ROW_COUNT_SQL = "SELECT ds, count(*) AS rows FROM flat_exports GROUP BY ds"

ROWS_PER_KEY_SQL = """SELECT nullif(trim(uid), '') AS uid, count(*) AS rows, count(DISTINCT ds) AS days,
  min(ds) AS first_ds, max(ds) AS last_ds FROM flat_exports GROUP BY nullif(trim(uid), '')"""

UNION_KEYS_SQL = """SELECT DISTINCT CAST(trim(uid) AS BIGINT) AS uid FROM flat_exports
WHERE nullif(trim(uid), '') IS NOT NULL"""

DISTINCT_UID_AUDIT_SQL = """SELECT count(DISTINCT ds) AS n_days, count(*) AS n_rows,
  count(DISTINCT CAST(nullif(trim(uid), '') AS BIGINT)) AS distinct_uids FROM flat_exports"""

PREVIEW_SQL = """SELECT ds, line_no, uid, title FROM flat_exports
WHERE ds = (SELECT max(ds) FROM flat_exports) ORDER BY line_no, uid, title LIMIT 5"""

TARGET_FRESHNESS_SQL = """SELECT loaded_ds, count(*) AS rows, count(*) FILTER (WHERE srcdate IS NULL) AS missing_srcdate,
  min(pubdate) AS oldest_pubdate, max(pubdate) AS newest_pubdate
FROM summary_snapshot GROUP BY loaded_ds"""

MERGE_UPDATES_SQL = f"""SELECT {ALL}, ds AS loaded_ds FROM {STAGED_LATEST} s
WHERE uid IN (SELECT uid FROM summary_snapshot)"""

MERGE_INSERTS_SQL = f"""SELECT {ALL}, ds AS loaded_ds FROM {STAGED_LATEST} s
WHERE uid NOT IN (SELECT uid FROM summary_snapshot)"""

DAILY_LOAD_SQL = f"""SELECT {ALL}, loaded_ds FROM summary_snapshot
WHERE uid NOT IN (SELECT uid FROM {STAGED_LATEST})
UNION ALL SELECT {ALL}, ds AS loaded_ds FROM {STAGED_LATEST}"""

UPSERT_SQL = DAILY_LOAD_SQL

REPLACE_STAGING_SQL = f"SELECT {ALL} FROM {STAGED_LATEST}"

APPEND_ROWS_SQL = f"SELECT {ALL}, ds AS loaded_ds FROM {STAGED_ALL_RUNS}"

WINNERS = f"""(SELECT * FROM {STAGED_ALL_RUNS} QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ds DESC) = 1)"""

BACKFILL_SQL = f"""SELECT {ALL}, loaded_ds FROM summary_snapshot WHERE uid NOT IN (SELECT uid FROM {WINNERS})
UNION ALL SELECT {ALL}, ds AS loaded_ds FROM {WINNERS}"""

RECONCILE_COUNTS_SQL = f"""WITH s AS (SELECT ds, uid FROM {STAGED_ALL_RUNS}),
first AS (SELECT uid, min(ds) AS first_ds FROM s GROUP BY uid),
ins AS (SELECT first_ds AS ds, count(*) AS inserted FROM first
        WHERE uid NOT IN (SELECT uid FROM summary_snapshot) GROUP BY first_ds),
per AS (SELECT c.ds, (SELECT count(*) FROM s WHERE s.ds = c.ds) AS batch_rows,
          coalesce(i.inserted, 0) AS inserted
        FROM {CALENDAR} c LEFT JOIN ins i USING (ds)),
run AS (SELECT *, (SELECT count(*) FROM summary_snapshot)
                   + sum(inserted) OVER (ORDER BY ds ROWS UNBOUNDED PRECEDING) AS after FROM per)
SELECT ds, batch_rows, after - inserted AS before, inserted, batch_rows - inserted AS updated, after
FROM run"""

SNAPSHOT_CHANGES_SQL = f"""WITH a AS ({BACKFILL_SQL})
SELECT a.uid, CASE WHEN b.uid IS NULL THEN 'inserted'
                   WHEN {' AND '.join(f'a.{_q(f)} IS NOT DISTINCT FROM b.{_q(f)}' for f in RECORD_FIELDS)}
                   THEN 'unchanged' ELSE 'updated' END AS status,
  CAST(CASE WHEN b.uid IS NULL THEN 0 ELSE
    {' + '.join(f'CASE WHEN a.{_q(f)} IS DISTINCT FROM b.{_q(f)} THEN 1 ELSE 0 END' for f in RECORD_FIELDS)}
  END AS INTEGER) AS changed_columns
FROM a LEFT JOIN summary_snapshot b USING (uid)"""

SEARCH_STAGED_ALL_RUNS = f"""(SELECT * FROM (SELECT ds, {sql_conformed()} FROM {LOOKUP})
 WHERE pubdate IS NOT NULL AND epubdate IS NOT NULL AND sortpubdate IS NOT NULL)"""

SEARCH_WINNERS = f"""(SELECT * FROM {SEARCH_STAGED_ALL_RUNS}
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ds DESC) = 1)"""

SEARCH_BACKFILL_SQL = f"""SELECT {ALL}, loaded_ds FROM summary_snapshot WHERE uid NOT IN (SELECT uid FROM {SEARCH_WINNERS})
UNION ALL SELECT {ALL}, ds AS loaded_ds FROM {SEARCH_WINNERS}"""

SEARCH_LATEST = f"""(SELECT * FROM {SEARCH_STAGED_ALL_RUNS} WHERE ds = {LATEST_RUN})"""

DAILY_SEARCH_LOAD_SQL = f"""SELECT {ALL}, loaded_ds FROM summary_snapshot WHERE uid NOT IN (SELECT uid FROM {SEARCH_LATEST})
UNION ALL SELECT {ALL}, ds AS loaded_ds FROM {SEARCH_LATEST}"""

# Archived entries: every member of every body's result except the index, in written order.
ENTRIES = """(SELECT ds, chunk_no, fetched_at,
    CAST(row_number() OVER (PARTITION BY ds, chunk_no ORDER BY i) - 1 AS INTEGER) AS entry_pos,
    k AS entry_key, v AS entry_json
  FROM (SELECT ds, chunk_no, fetched_at, unnest(json_keys(r)) AS k,
               unnest(json_extract(r, '$.*')) AS v, unnest(range(len(json_keys(r)))) AS i
        FROM (SELECT ds, chunk_no, fetched_at, json_extract(body, '$.result') AS r
              FROM lookup_archive))
  WHERE k <> 'uids')"""

EXPLODE_ENVELOPE_SQL = f"""SELECT ds, chunk_no, entry_pos, entry_key,
  json_extract_string(entry_json, '$.uid') AS uid,
  list_contains(json_keys(entry_json), 'error') AS has_error
FROM {ENTRIES}"""

DISTINCT_KEY_COUNT_SQL = f"""SELECT count(*) AS entries,
  count(DISTINCT CAST(nullif(trim(json_extract_string(entry_json, '$.uid')), '') AS BIGINT)) AS distinct_uids,
  count(*) FILTER (WHERE list_contains(json_keys(entry_json), 'error')) AS error_entries
FROM {ENTRIES}"""

FIELD_LIST = "[" + ", ".join(f"'{f}'" for f in RECORD_FIELDS) + "]"

SCHEMA_DRIFT_SQL = f"""WITH e AS (SELECT ds, json_keys(entry_json) AS keys FROM {ENTRIES}),
d AS (
  SELECT ds, 'error' AS field, 'error' AS kind FROM e WHERE list_contains(keys, 'error')
  UNION ALL
  SELECT ds, unnest(list_distinct(list_filter(keys, lambda x: NOT list_contains({FIELD_LIST}, x)))), 'unknown'
  FROM e WHERE NOT list_contains(keys, 'error')
  UNION ALL
  SELECT ds, unnest(list_filter({FIELD_LIST}, lambda x: NOT list_contains(keys, x))), 'missing'
  FROM e WHERE NOT list_contains(keys, 'error'))
SELECT ds, field, kind, count(*) AS entries FROM d GROUP BY ds, field, kind"""

ARCHIVE_INVENTORY_SQL = f"""WITH e AS (SELECT ds, chunk_no, entry_pos, json_extract_string(entry_json, '$.uid') AS uid
           FROM {ENTRIES}),
b AS (SELECT a.ds, a.chunk_no, a.fetched_at,
        coalesce(json_array_length(json_extract(a.body, '$.result.uids')), 0) AS listed,
        json_extract_string(a.body, '$.result.uids[*]') AS listed_uids,
        (SELECT count(*) FROM e WHERE e.ds = a.ds AND e.chunk_no = a.chunk_no) AS entries,
        (SELECT list(uid ORDER BY entry_pos) FROM e WHERE e.ds = a.ds AND e.chunk_no = a.chunk_no) AS entry_uids
      FROM lookup_archive a)
SELECT ds, count(*) AS bodies, sum(listed) AS listed, sum(entries) AS entries,
  (SELECT count(DISTINCT uid) FROM e WHERE e.ds = b.ds) AS distinct_uids,
  count(*) FILTER (WHERE listed_uids IS DISTINCT FROM coalesce(entry_uids, [])) AS mismatched_bodies,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM b GROUP BY ds"""


def _duck_type(name: str):
    """The json_transform structure of record field ``name`` (uid and dates stay text)."""
    t = ARRAY_TYPES.get(name)
    if t is None:
        return "VARCHAR"
    el = t.elementType
    if hasattr(el, "fields"):
        return [{f.name: ("INTEGER" if f.dataType.typeName() == "integer" else "VARCHAR")
                 for f in el.fields}]
    return ["VARCHAR"]


RECORD_SPEC = json.dumps({f: _duck_type(f) for f in RECORD_FIELDS})

ARCHIVE_RECORDS = f"""(SELECT ds, chunk_no, entry_pos, unnest(json_transform(entry_json, '{RECORD_SPEC}'))
  FROM {ENTRIES})"""

ARCHIVE_STAGED = f"""(SELECT * FROM (SELECT ds, {sql_conformed()} FROM
   (SELECT * FROM {ARCHIVE_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY ds, uid ORDER BY chunk_no DESC, entry_pos DESC) = 1))
 WHERE pubdate IS NOT NULL AND epubdate IS NOT NULL AND sortpubdate IS NOT NULL)"""

ARCHIVE_LATEST = f"(SELECT * FROM {ARCHIVE_STAGED} WHERE ds = (SELECT max(ds) FROM lookup_archive))"

CLEAN_BATCH_SQL = f"SELECT {ALL} FROM {ARCHIVE_LATEST}"

DAILY_LOAD_FROM_ARCHIVE_SQL = f"""SELECT {ALL}, loaded_ds FROM summary_snapshot
WHERE uid NOT IN (SELECT uid FROM {ARCHIVE_LATEST})
UNION ALL SELECT {ALL}, ds AS loaded_ds FROM {ARCHIVE_LATEST}"""

ARCHIVE_WINNERS = f"""(SELECT * FROM {ARCHIVE_STAGED}
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ds DESC) = 1)"""

BACKFILL_FROM_ARCHIVE_SQL = f"""SELECT {ALL}, loaded_ds FROM summary_snapshot
WHERE uid NOT IN (SELECT uid FROM {ARCHIVE_WINNERS})
UNION ALL SELECT {ALL}, ds AS loaded_ds FROM {ARCHIVE_WINNERS}"""

ROUTE_EQUIVALENCE_SQL = f"""WITH a AS (SELECT * FROM {ARCHIVE_STAGED}),
f AS (SELECT * FROM {STAGED_ALL_RUNS} WHERE ds IN (SELECT ds FROM lookup_archive))
SELECT coalesce(a.ds, f.ds) AS ds, coalesce(a.uid, f.uid) AS uid,
  CASE WHEN f.uid IS NULL THEN 'archive_only' WHEN a.uid IS NULL THEN 'feed_only' ELSE 'different' END AS status
FROM a FULL JOIN f ON a.ds = f.ds AND a.uid = f.uid
WHERE f.uid IS NULL OR a.uid IS NULL
   OR {' OR '.join(f'a.{_q(c)} IS DISTINCT FROM f.{_q(c)}' for c in RECORD_FIELDS)}"""

NESTED_TO_TEXT_SQL = "SELECT uid, " + ", ".join(
    f"to_json({_q(c)}) AS {_q(c)}" for c in ARRAY_FIELDS) + " FROM summary_snapshot"

EXPORT_DAILY_CSV_SQL = f"SELECT {ALL}, ds FROM {ARCHIVE_LATEST}"

ARCHIVE_RAW_SQL = READ_RAW_SQL

CONCAT_BATCHES_SQL = f"""WITH d AS (SELECT max(ds) AS ds FROM lookup_archive)
SELECT 'feed' AS source, uid, pubdate, epubdate, sortpubdate, title FROM record_feed, d
WHERE mdat BETWEEN d.ds - 2 AND d.ds - 1
UNION ALL
SELECT 'archive', json_extract_string(entry_json, '$.uid'), json_extract_string(entry_json, '$.pubdate'),
  json_extract_string(entry_json, '$.epubdate'), json_extract_string(entry_json, '$.sortpubdate'),
  json_extract_string(entry_json, '$.title')
FROM {ENTRIES} e WHERE e.ds = (SELECT ds FROM d)"""

BASE_URL = "https://eutils.ncbi.nlm.nih.gov/entrez/eutils/"

BUILD_REQUESTS_SQL = f"""WITH b AS ({BATCH_IDS_SQL})
SELECT ds, 'search' AS kind, CAST(NULL AS INTEGER) AS batch_no,
  '{BASE_URL}esearch.fcgi?db=pubmed&term=covid&mindate=' || strftime(ds - 2, '%Y/%m/%d')
  || '&maxdate=' || strftime(ds - 1, '%Y/%m/%d') || '&datetype=mdat&retmax=10000&retmode=json' AS url
FROM (SELECT DISTINCT ds FROM b)
UNION ALL
SELECT ds, 'lookup', batch_no,
  '{BASE_URL}esummary.fcgi?db=pubmed&id=' || ids || '&retmax=10000&retmode=json' FROM b"""

STREAM_RUN_COUNTS_SQL = f"""SELECT c.ds, count(DISTINCT f.seq) AS rows, count(DISTINCT f.uid) AS ids,
  count(DISTINCT CASE WHEN f.received_at >= CAST(c.ds AS TIMESTAMP) THEN f.seq END) AS late_rows
FROM {CALENDAR} c LEFT JOIN record_feed f ON f.mdat BETWEEN c.ds - 2 AND c.ds - 1
GROUP BY c.ds"""


def _flat_stamp(c: str) -> str:
    t = f"trim({_q(c)})"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN try_cast({t} AS TIMESTAMP) END")


AUDIT_VS_TARGET_SQL = f"""WITH e AS (SELECT ds, CAST(nullif(trim(uid), '') AS BIGINT) AS u,
    {_flat_stamp('pubdate')} AS p, {_flat_stamp('epubdate')} AS q, {_flat_stamp('sortpubdate')} AS s
  FROM flat_exports),
g AS (SELECT ds, count(*) FILTER (WHERE u IS NULL) + count(u) - count(DISTINCT u)
          + count(*) FILTER (WHERE p IS NULL OR q IS NULL OR s IS NULL) AS bad
      FROM e GROUP BY ds),
a AS (SELECT count(DISTINCT ds) AS days, count(DISTINCT u) AS distinct_uids FROM e)
SELECT days, distinct_uids,
  CASE WHEN (SELECT max(bad) FROM g) > 0 THEN NULL ELSE distinct_uids END AS target_rows,
  coalesce((SELECT max(bad) FROM g) = 0, false) AS agree
FROM a"""

TARGET_QUALITY_SQL = """WITH m AS (
  SELECT 'uid' AS column_name, 'null_check' AS check_name, count(*) FILTER (WHERE uid IS NULL) AS observed FROM summary_snapshot
  UNION ALL SELECT 'uid', 'unique_check', count(uid) - count(DISTINCT uid) FROM summary_snapshot
  UNION ALL SELECT 'pubdate', 'null_check', count(*) FILTER (WHERE pubdate IS NULL) FROM summary_snapshot
  UNION ALL SELECT 'epubdate', 'null_check', count(*) FILTER (WHERE epubdate IS NULL) FROM summary_snapshot
  UNION ALL SELECT 'sortpubdate', 'null_check', count(*) FILTER (WHERE sortpubdate IS NULL) FROM summary_snapshot),
r AS (SELECT c.check_id, c.column_name, c.check_name, c.equal_to, c.tolerance, m.observed,
        abs(m.observed - c.equal_to) <= coalesce(c.tolerance, 0) * c.equal_to AS passed
      FROM column_checks c JOIN m USING (column_name, check_name))
SELECT *, bool_and(passed) OVER () AS gate_passed FROM r"""
