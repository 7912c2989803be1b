"""Line dedup with a log-template tree, in plain DataFrame and SQL functions.

Every line takes one path through the tree: by its number of tokens, its first and its second token.
Where few lines share a token, it stands for a variable field and the path leads through a wildcard;
numbers are wildcards from the start. Only lines go there that share enough neighbouring tokens, at the
same places, with other lines of their length; prose hardly ever does. Within a leaf, tokens that few different lines have at a place
give way to tokens that more lines have there; lines that agree in the latter belong to one template.
Lines of a template that recurs in many documents are dropped everywhere but in the first of these.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briskload.llm.tables import narrow, written

MIN_DOCS = 5
# Lines of fewer tokens recur only as a whole.
SHORT = 3
# A template keeps at least five eighths of a line's tokens. Then a quarter of its pairs are kept whole.
KEPT = "8 * size({}) >= 5 * size"

_TOKENS = "array_remove(split(translate({}, '\\t\\r', '  '), ' '), '')"


def _line_tokens(line: str) -> str:
    """SQL: the tokens of a line with wildcards for numbers; numbers alone stand for themselves."""
    return _TOKENS.format(f"IF({line} RLIKE '[^0-9\\s\\p{{Punct}}]', regexp_replace({line}, '[0-9]+', '*'), {line})")


def _line_keys(line: str) -> str:
    """SQL: a line's hash, its number of tokens and the hashes of its pairs of tokens."""
    # in a line of odd length the last two tokens are a pair too, and all tokens at even places another
    odd = "array(xxhash64(size(t), -1, t[size(t) - 2], t[size(t) - 1]), xxhash64(size(t), -2, filter(t, (x, i) -> i % 2 = 0)))"
    return f"""element_at(transform(array({_line_tokens(line)}), t -> named_struct('whole', xxhash64(size(t), t), 'size', size(t), 'pairs',
        IF(size(t) < {SHORT}, array(), concat(transform(sequence(0, size(t) - 2, 2), i -> xxhash64(size(t), i, t[i], t[i + 1])),
            IF(size(t) % 2 = 1, {odd}, array()))))), 1)"""


def _step(lines: DataFrame, token: str, min_docs: int) -> DataFrame:
    """Lines (path, `token`) one step further down: by the token, or by a wildcard if few lines share it."""
    lines = lines.withColumn("next", F.xxhash64("path", token))
    common = lines.groupBy("next").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("next", F.lit(True).alias("common"))
    return (lines.join(narrow(written(common, "tree_nodes")), "next", "left")
            .withColumn("path", F.when(F.col("common"), F.col("next")).otherwise(F.xxhash64("path", F.lit("*")))).drop("next", "common", token))


def _variable_templates(docs: DataFrame, lines: DataFrame, min_docs: int) -> DataFrame:
    """The templates (whole, template) of different lines that agree in most of their tokens.

    In a leaf, each number of lines that have a token at its place is a level. A line has a template
    for every level: its tokens of that level or above, the others and numbers being variable.
    """
    pairs = lines.select("whole", "size", F.explode("pairs").alias("pair"))
    common = pairs.groupBy("pair").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("pair")
    shared = (pairs.join(narrow(written(common, "common_pairs")), "pair").distinct()
              .groupBy("whole", "size").agg(F.count("*").alias("n")).where("8 * n >= size").select("whole"))
    shared = narrow(written(shared, "lines_with_common_pairs"))
    readable = docs.join(narrow(written(lines.join(shared, "whole", "left_semi").groupBy("whole").agg(F.min("doc").alias("doc"))
                                        .select("doc").distinct(), "documents_with_common_pairs")), "doc", "left_semi")
    texts = (readable.select(F.explode(F.split("text", "\n")).alias("words")).withColumn("t", F.expr(_line_tokens("words"))).select("words", F.xxhash64(F.size("t"), "t").alias("whole"))
             .join(shared, "whole").groupBy("whole").agg(F.first("words").alias("words"))
             .withColumn("t", F.expr(_TOKENS.format("regexp_replace(words, '[0-9]+', '*')"))))
    texts = written(texts.select("whole", "t", F.expr("CAST(size(t) AS bigint)").alias("path"), F.col("t")[0].alias("first"), F.col("t")[1].alias("second")),
                    "different_lines")
    placed = _step(_step(texts, "first", min_docs), "second", min_docs).withColumnRenamed("path", "leaf")
    spots = "transform(t, (x, i) -> IF(x RLIKE '^[*\\\\p{Punct}]+$', NULL, xxhash64(leaf, i, x)))"
    texts = written(placed.select("leaf", "whole", F.size("t").alias("size"), F.expr(f"array_compact({spots})").alias("spots")), "leaf_tokens")
    spots = texts.select("leaf", "whole", "size", F.explode("spots").alias("spot"))
    # levels are exact up to eight lines and then a fifth apart
    levels = (spots.groupBy("spot").agg(F.count("*").alias("n")).where("n > 1")
              .select("spot", F.floor(4 * F.log2("n")).cast("int").alias("level")))
    agreed = (spots.join(narrow(written(levels, "levels")), "spot").groupBy("leaf", "whole", "size")
              .agg(F.sort_array(F.collect_list(F.struct("spot", "level"))).alias("same")).where(KEPT.format("same")))
    found = f"""filter(transform(array_distinct(same.level), l -> filter(same, x -> x.level >= l).spot),
        x -> {KEPT.format("x")})"""
    return agreed.select("whole", F.explode(F.expr(f"transform({found}, x -> xxhash64(x))")).alias("template")).distinct()


def recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = MIN_DOCS) -> DataFrame:
    """The lines to drop: key and an array with their numbers, counted from 0.

    A template recurs if its lines are in `min_docs` documents or more; the document with the
    smallest key keeps them. Lines of one or two tokens recur as a whole; blank lines are never
    dropped. A document without such lines, or without text, has no row. Repeated rows of a document
    count as one document.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    lines = (docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "words"))
             .where(r"words RLIKE '[^ \\t\\r]'").withColumn("found", F.expr(_line_keys("words"))))
    lines = written(lines.select("doc", "line", "found.*"), "lines")
    variable = narrow(written(_variable_templates(docs, lines, min_docs), "variable_templates"))
    found = (lines.select("doc", "line", F.col("whole").alias("template"))
             .unionByName(lines.select("doc", "line", "whole").join(variable, "whole").drop("whole")))
    common = (found.select("template", "doc").distinct()
              .groupBy("template").agg(F.count("*").alias("n"), F.min("doc").alias("first"))
              .where((F.col("n") >= min_docs) & (F.col("n") > 1)).select("template", "first"))
    return (found.join(narrow(written(common, "templates")), "template").where("doc <> first")
            .groupBy("doc").agg(F.collect_set("line").alias("lines")).withColumnRenamed("doc", key))


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = MIN_DOCS) -> DataFrame:
    """All documents, without the lines of recurring templates.

    Every column stays, and `n_dropped`, the number of dropped lines, is added (an input column of
    that name is replaced). Texts without such lines, NULL and empty ones are unchanged.
    """
    doc, lines = (f"_{name}_{uuid4().hex}" for name in ("doc", "lines"))  # free whatever columns there are
    found = narrow(written(recurring_lines(docs, key, text, min_docs)
                           .select(F.col(key).alias(doc), F.col("lines").alias(lines)), "dropped_lines"))
    kept = F.expr(f"array_join(filter(split(`{text}`, '\\n'), (l, i) -> NOT array_contains({lines}, i)), '\\n')")
    return (docs.join(found, F.col(key) == F.col(doc), "left")
            .withColumns({text: F.when(F.col(lines).isNull(), F.col(text)).otherwise(kept),
                          "n_dropped": F.coalesce(F.size(lines), F.lit(0)).cast("bigint")})
            .drop(doc, lines))
