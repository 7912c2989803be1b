"""Text cleaning, key conversion and whole-word matching as column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and decimal digits; everything else separates.
_WORD_CHAR = r"\p{L}\p{Nd}"


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; every other value, whitespace included, is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))


def contains_word(text: Column | str, term: str) -> Column:
    """True when some word of ``text`` equals ``term``, case ignored; NULL text never matches.

    One regular expression per row keeps the test inside generated code, with no word array.
    """
    col = F.col(text) if isinstance(text, str) else text
    pattern = f"(^|[^{_WORD_CHAR}]){re.escape(term.lower())}([^{_WORD_CHAR}]|$)"
    return F.coalesce(F.lower(col).rlike(pattern), F.lit(False))


_BLANK = "{c} IS NULL OR trim({c}) = ''"
_ID = "trim({c}) RLIKE '^[0-9]+$' AND try_cast(trim({c}) AS BIGINT) IS NOT NULL"
_FAIL = "raise_error(concat('uid is not a 64-bit decimal id: ', coalesce({c}, 'NULL')))"
_OTHERWISE = {
    "null": "NULL",
    "fail": _FAIL,
    "blank to null": f"CASE WHEN NOT ({_BLANK}) THEN {_FAIL} END",
}


def key_sql(c: str, otherwise: str) -> str:
    """SQL: key text ``c`` as BIGINT if it is trimmed digits within 64 bits, so '7' and '007' are equal.

    ``otherwise`` says what any other text does: "null" gives NULL, "fail" fails the job, and
    "blank to null" does so for all but blank and NULL text.
    """
    rule = f"CASE WHEN {_ID} THEN try_cast(trim({{c}}) AS BIGINT) ELSE {_OTHERWISE[otherwise]} END"
    return rule.format(c=c if c.startswith("(") else f"`{c}`")


def to_key(c: str, required: bool = False) -> Column:
    """Convert key text column ``c`` to BIGINT, failing the job unless it is trimmed digits.

    Blank or NULL text gives NULL, or fails too if the key is ``required``.
    """
    return F.expr(key_sql(c, "fail" if required else "blank to null"))
