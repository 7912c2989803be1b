"""Publication-date parsing as column expressions.

Dates arrive as free text. A value is trimmed and then read by one of five shapes:
``YYYY Mon D``, ``YYYY Mon``, ``YYYY``, ``YYYY/MM/DD HH:MM`` and ``YYYY/MM/DD``, where Mon is an
English three-letter month name in any case. A missing month or day is 1 and a missing time is
midnight. Seasons, ranges, impossible days and years outside 1677 to 2262 (the span a
nanosecond timestamp can hold) give NULL. The timestamp is built from its parts with
``try_make_timestamp_ntz``, so no session time zone is involved and bad input never raises.

Parsing takes two projections: the first splits each text into its shape and tokens once, the
second assembles the timestamp from them. Keeping them apart stops the optimizer from
repeating the regular expressions for every part, which keeps generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Years a stored timestamp may carry.
MIN_YEAR, MAX_YEAR = 1677, 2262

_NAMED = "^[0-9]{4}( [A-Za-z]{3}( [0-9]{1,2})?)?$"
_NUMERIC = "^[0-9]{4}/[0-9]{2}/[0-9]{2}( [0-9]{2}:[0-9]{2})?$"
_TOKEN = "[0-9]+|[A-Za-z]+"
_MONTH_MAP = "map(" + ", ".join(f"'{m}', {i + 1}" for i, m in enumerate(MONTHS)) + ")"

# Each template is one SQL expression, so a whole parse costs one call to build.
_TOKENS_SQL = """named_struct(
  'shape', CASE WHEN trim({c}) RLIKE '{named}' THEN 'named'
                WHEN trim({c}) RLIKE '{numeric}' THEN 'numeric' END,
  'tok', CASE WHEN trim({c}) RLIKE '{named}' OR trim({c}) RLIKE '{numeric}'
              THEN regexp_extract_all(trim({c}), '{token}', 0) END)"""

_FROM_TOKENS_SQL = """CASE WHEN {p}.shape IS NOT NULL
      AND cast({p}.tok[0] AS INT) BETWEEN {lo} AND {hi} THEN
  try_make_timestamp_ntz(
    cast({p}.tok[0] AS INT),
    CASE WHEN size({p}.tok) < 2 THEN 1
         WHEN {p}.shape = 'numeric' THEN cast({p}.tok[1] AS INT)
         ELSE try_element_at({months}, lower({p}.tok[1])) END,
    CASE WHEN size({p}.tok) < 3 THEN 1 ELSE cast({p}.tok[2] AS INT) END,
    CASE WHEN size({p}.tok) < 5 THEN 0 ELSE cast({p}.tok[3] AS INT) END,
    CASE WHEN size({p}.tok) < 5 THEN 0 ELSE cast({p}.tok[4] AS INT) END,
    0)
END"""

_PRECISION_SQL = """CASE WHEN ({ts}) IS NULL THEN 'invalid'
     WHEN size({p}.tok) >= 3 THEN 'day'
     WHEN size({p}.tok) = 2 THEN 'month'
     ELSE 'year' END"""


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def tokens_sql(c: str) -> str:
    return _TOKENS_SQL.format(c=_q(c), named=_NAMED, numeric=_NUMERIC, token=_TOKEN)


def from_tokens_sql(p: str) -> str:
    return _FROM_TOKENS_SQL.format(p=_q(p), lo=MIN_YEAR, hi=MAX_YEAR, months=_MONTH_MAP)


def date_tokens(c: str) -> Column:
    """First step: ``struct(shape, tok)``; shape is 'named', 'numeric' or NULL if neither."""
    return F.expr(tokens_sql(c))




def parse_date(c: str) -> Column:
    """Parse one date text column to TIMESTAMP_NTZ in a single expression."""
    return F.expr(_FROM_TOKENS_SQL.format(p=f"({tokens_sql(c)})", lo=MIN_YEAR, hi=MAX_YEAR,
                                          months=_MONTH_MAP))


def with_dates(df: DataFrame, cols: dict[str, str], unparsed: dict[str, str] = None,
               precision: dict[str, str] = None) -> DataFrame:
    """Add parsed dates ``{output: source text column}`` in two projections.

    ``unparsed`` maps an output column to the source whose text it keeps when that text is
    neither blank nor readable; ``precision`` maps an output to the source it classifies.
    """
    unparsed = unparsed or {}
    precision = precision or {}
    sources = sorted(set(cols.values()) | set(unparsed.values()) | set(precision.values()))
    tmp = {s: f"_dp_{s}" for s in sources}
    step = df.withColumns({tmp[s]: date_tokens(s) for s in sources})
    parsed = {s: from_tokens_sql(tmp[s]) for s in sources}
    out = {}
    for name, s in cols.items():
        out[name] = F.expr(parsed[s])
    for name, s in unparsed.items():
        out[name] = F.expr(f"CASE WHEN trim({_q(s)}) <> '' AND ({parsed[s]}) IS NULL "
                           f"THEN {_q(s)} END")
    for name, s in precision.items():
        out[name] = F.expr(_PRECISION_SQL.format(ts=parsed[s], p=_q(tmp[s])))
    return step.withColumns(out).drop(*tmp.values())
