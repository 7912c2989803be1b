"""Secret scans in plain SQL functions: known forms by pattern, unknown ones by entropy.

A window slides over each long unbroken string. The entropy of its characters follows from the
counts of the one that leaves and the one that enters; a string whose window reaches the bound of
its character class is reported, unless the allow-list knows it as harmless.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# kind: pattern, group whose length counts, least length. \x20 is a space, \x22 and \x27 are quotes.
FORMS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Unbroken strings that may be a secret of no known form.
ENTROPY = "entropy"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
PIECE = 200  # long strings are measured in pieces of so many windows, which makes the time linear
# What strings of a character class look like, and the least entropy of a window in bits a character.
# The first class that fits counts. Letters alone need more, as joined words come close to random ones.
CLASSES = {
    "hex": (r"^[0-9A-Fa-f]+$", 3.0),
    "mixed": (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])", 3.7),
    "lower": (r"^(?=.*[0-9])(?=.*[a-z])", 3.5),
    "upper": (r"^(?=.*[0-9])(?=.*[A-Z])", 3.5),
    "letters": (r"^(?=.*[A-Z])(?=.*[a-z])", 3.8),
}
# Harmless strings: UUIDs, runs of the alphabet or of digits, placeholders, words joined by signs or capitals.
# Repeated groups are possessive, as they would otherwise go one call deeper for each repetition.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)abcdefgh|01234567|12345678|example|placeholder|xxxxxx",
    r"^[A-Za-z]*+[0-9]{0,4}+(?:[-_/=+][A-Za-z]*+[0-9]{0,4}+)++$",
    r"^[A-Za-z][a-z]++(?:[A-Z][a-z]{2,}+)++$",
)


def _spans(kind: str, rank: int, pattern: str, group: int, least: int) -> str:
    """SQL: the spans of a kind's matches, placed by the lengths of matches and of text between."""
    sized = f"regexp_extract_all(t, r'{pattern}', {group})" if group else f"concat({kind}_found)"
    return f"""IF(size({kind}_found) = 0, array(), filter(aggregate(
        arrays_zip(split(t, r'{pattern}', -1), concat({kind}_found), {sized}),
        named_struct('at', 0, 'out', CAST(array() AS array<struct<start:int,rank:int,kind:string,stop:int,size:int>>)),
        (a, x) -> named_struct(
            'at', a.at + length(x.`0`) + coalesce(length(x.`1`), 0),
            'out', IF(x.`1` IS NULL, a.out, concat(a.out, array(named_struct(
                'start', a.at + length(x.`0`), 'rank', {rank}, 'kind', '{kind}',
                'stop', a.at + length(x.`0`) + length(x.`1`), 'size', length(x.`2`)))))),
        a -> a.out), x -> x.size >= {least}))"""


def peak_entropy(text: str, window: int = WINDOW) -> str:
    """SQL: the highest Shannon entropy of any `window` characters in a row, in bits a character.

    With c the count of each character in the window, the entropy is log2(w) - sum(c log2 c) / w,
    and a step changes only two of the counts. A text shorter than the window gives 0.
    """
    terms = "array(" + ", ".join(f"{c * log2(c) if c else 0.0!r}D" for c in range(window + 1)) + ")"

    def count(part: str, char: str) -> str:
        return f"(length({part}) - length(replace({part}, {char}, '')))"

    out = count(f"substring({text}, i - {window}, {window})", f"substring({text}, i - {window}, 1)")
    new = count(f"substring({text}, greatest(i - {window - 1}, 1), least(i - 1, {window - 1}))", f"substring({text}, i, 1)")
    step = (f"a.s + get({terms}, {new} + 1) - get({terms}, {new})"
            f" - IF(i > {window}, get({terms}, {out}) - get({terms}, {out} - 1), 0D)")
    top = window * log2(window)
    return f"""aggregate(sequence(1, greatest(length({text}), 1)), named_struct('s', 0D, 'low', {top!r}D),
        (a, i) -> named_struct('s', {step}, 'low', IF(i >= {window}, least(a.low, {step}), a.low)),
        a -> {log2(window)!r}D - a.low / {window})"""


def _secret(text: str) -> str:
    """SQL: whether a candidate string reaches its class's entropy and isn't known as harmless."""
    harmless = " OR ".join(f"{text} RLIKE r'{p}'" for p in ALLOWED)
    bound = " ".join(f"WHEN {text} RLIKE r'{p}' THEN {least}D" for p, least in CLASSES.values())
    pieces = f"regexp_extract_all({text}, r'(?=(.{{1,{PIECE + WINDOW - 1}}})).{{1,{PIECE}}}', 1)"
    return f"NOT ({harmless}) AND array_max(transform({pieces}, p -> {peak_entropy('p')})) >= CASE {bound} END"


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of probable secrets in every whole text.

    Returns key, n_assign, n_access, n_hex, n_entropy, base_spans (those of the known forms) and
    spans (all), as kind:start:end in code points, end exclusive, by start and then kind, joined
    by commas. A string found by entropy that overlaps a known form isn't reported again. A NULL
    or empty text has no spans. Rows are judged alone; other columns don't matter.
    """
    found = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    patterns = {**{kind: form[0] for kind, form in FORMS.items()}, ENTROPY: CANDIDATE}
    found = found.withColumns({f"{kind}_found": F.expr(f"regexp_extract_all(t, r'{p}', 0)") for kind, p in patterns.items()})
    found = found.withColumns(
        {kind: F.expr(_spans(kind, rank, *form)) for rank, (kind, form) in enumerate(FORMS.items())}
        | {ENTROPY: F.expr(f"""IF(exists({ENTROPY}_found, x -> {_secret('x')}),
            {_spans(ENTROPY, len(FORMS), CANDIDATE, 0, WINDOW)}, array())""")})
    found = found.withColumn("base", F.expr(f"array_sort(concat({', '.join(FORMS)}))"))
    found = found.withColumn(ENTROPY, F.expr(f"""filter({ENTROPY}, s -> NOT exists(base, b -> b.start < s.stop AND s.start < b.stop)
        AND exists(array(substring(t, s.start + 1, s.size)), x -> {_secret('x')}))"""))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    return found.select(
        F.col("k").alias(key), *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in [*FORMS, ENTROPY]),
        F.expr(joined.format("base")).alias("base_spans"),
        F.expr(joined.format(f"array_sort(concat(base, {ENTROPY}))")).alias("spans"))
