"""Codecs between the nine native list columns and their text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from briskload.schema import ARRAY_TYPES

# to_json keeps NULL struct members so that the text parses back to the same value.
_JSON_OUT = {"ignoreNullFields": "false"}
# Legacy exports wrote Python list literals: single or double quotes, backslash escapes.
_LITERAL_IN = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "false",
}


def list_to_json(name: str) -> Column:
    """Serialise list column ``name`` to compact JSON text; NULL stays NULL, [] stays []."""
    return F.to_json(F.col(name), _JSON_OUT)


def json_to_list(c: Column | str, name: str) -> Column:
    """Parse JSON text back into the native type of list column ``name``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.from_json(col, ARRAY_TYPES[name].simpleString())


def literal_to_list(c: Column | str, name: str) -> Column:
    """Read a Python list literal (strings or dicts, either quote style) as list ``name``.

    Blank text, 'NA' and anything that is not such a literal give NULL. The literal forms the
    legacy loader wrote are a subset of what Spark's lenient JSON reader accepts, so the JSON
    reader does the parsing on the JVM.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.trim(col)
    looks_like_list = text.startswith("[") & text.endswith("]")
    # JSON has no \xNN; an even number of backslashes before it stands for themselves
    text = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    # \UNNNNNNNN stands for one character; what follows it in its part of the text stays
    parts = F.split(text, r"(?<=(?<!\\)(?:\\\\){0,9})\\U(?=[0-9a-fA-F]{8})")
    char = lambda part: F.concat(F.decode(F.unhex(F.substr(part, F.lit(1), F.lit(8))), "UTF-32"), F.substr(part, F.lit(9)))
    text = F.when(text.contains("\\U"), F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), char), ""))).otherwise(text)
    # within brackets, anything beside the literal is a syntax error or a second element
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{ARRAY_TYPES[name].simpleString()}>", _LITERAL_IN)
    return F.when(looks_like_list & (F.size(parsed) == 1), F.try_element_at(parsed, F.lit(1)))
