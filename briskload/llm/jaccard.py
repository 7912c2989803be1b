"""Near-duplicate texts: an exact similarity join on word shingles with adaptive prefixes.

All shingles have one order, common ones last. If two texts are similar enough, their first
shingles, in a number that follows from the set's size, share one at least; each further shingle
raises what they must share by one. A text whose prefix would draw many candidates takes more
shingles and so asks for more matches. What lies behind the prefixes can't make up for any number of
misses either, so close pairs must share still more. Pairs that reach the number are compared by
sketches of two to four bits a shingle, which tell a least number of shingles that only one text has. Few
pairs but similar ones pass, and only their whole sets are read and compared.

Copies count once. Texts that share a prefix shingle are first compared with one of them; what that
joins into one component is never paired again, so a large group of near copies costs no more than
its size. All remaining pairs across components follow. By then both sizes are known, which says how
early in either text a shared shingle must stand: near copies that differ too much have so many
shingles of their own ahead of the common ones that they never meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from briskload.llm.common import CLASS, COMMON_SHARE, COUNTED, common_grams, common_words, commonness, distinct, ranked
from briskload.llm.components import connected
from briskload.llm.tables import narrow, written
from briskload.llm.words import Block, blocks, mix, ngram_hashes, sums, text_column, whole_ngrams, word_hashes

SHINGLE = 5
PERCENT = 80
MAX_LEVEL = 5
VERIFY_COST = 10.0  # comparing two sets, as against reading one candidate of a shingle
_SALT = np.uint64(0x2545F4914F6CDD1D)


def _shingles(block: Block, n: int, common: tuple, frequent: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Text and ranked hash of all distinct shingles; a text with fewer words has one of all its words."""
    words, count = word_hashes(block), block.counts()
    whole = np.flatnonzero(whole_ngrams(block, n))
    of = [block.text_of_word()[whole]]
    keys = [ranked(ngram_hashes(words, n)[whole], common, commonness(words, frequent, n)[whole])]
    for size in range(1, n):
        short = np.flatnonzero(count == size)
        if len(short):
            of.append(short)
            keys.append(mix(ngram_hashes(words, size)[block.word_bounds[short]] + np.uint64(size)) >> np.uint64(8))
    return distinct(np.concatenate(of), np.concatenate(keys))


def _prefixes(keys: np.ndarray, bounds: np.ndarray, percent: int, texts: float) -> tuple[np.ndarray, np.ndarray]:
    """Per text its level (how many shingles must be shared) and the length of its prefix."""
    size = np.diff(bounds)
    need = -(-percent * size // 100)  # what a similar text shares at least
    common = (keys >> CLASS).astype(float) - COUNTED
    others = np.where(common >= 0, texts * COMMON_SHARE * 2.0 ** (common + 1), 0.0)
    ahead = np.concatenate([[0.0], np.cumsum(others)])
    best, level = np.full(len(size), np.inf), np.ones(len(size), dtype=np.int64)
    for want in range(1, MAX_LEVEL + 1):
        length = np.minimum(size - need + want, size)
        reads = ahead[bounds[:-1] + length] - ahead[bounds[:-1]]
        cost = np.where(want <= np.maximum(need, 1), length + reads + VERIFY_COST * reads / want, np.inf)
        level[cost < best] = want
        best = np.minimum(best, cost)
    return level, np.minimum(size - need + level, size)


def _lists(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One list per text, of values[start : start + size]."""
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values[at].view(np.int64)))


def _sketches(of: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Per text the size of its set and a bitmap: whether an odd number of its shingles fall on each bit."""
    bits = np.left_shift(64, np.ceil(np.log2(np.maximum(2 * sizes, 64) / 64)).astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(bits)])
    at = starts[of] + (mix(keys) & (bits[of] - 1).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(at, minlength=starts[-1]) & 1).astype(np.uint8)
    words = np.insert(np.packbits(odd, bitorder="little").view(np.uint64), starts[:-1] // 64, sizes.astype(np.uint64))
    ends = (8 * (starts // 64 + np.arange(len(starts)))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(words)])


def _may_be_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """False only if the sketches show that the sets differ too much."""
    size, x, y = int(x[0] + y[0]), x[1:], y[1:]
    if len(x) < len(y):
        x, y = y, x
    x = np.bitwise_xor.reduce(x.reshape(-1, len(y)))  # a bitmap folds onto a shorter one
    return (100 + percent) * int(np.bitwise_count(x ^ y).sum()) <= (100 - percent) * size


def _are_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([x, y]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _passing(pairs: DataFrame, values: DataFrame, test: Callable[[np.ndarray, np.ndarray, int], bool], percent: int) -> DataFrame:
    """The pairs (a, b) whose values, from (doc, value), pass the test."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [test(*(np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in both), percent)
                    for both in zip(batch.column("value_a"), batch.column("value_b"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    first, second = (values.select(F.col("doc").alias(x), F.col("value").alias(f"value_{x}")) for x in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "value_a", "value_b").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    percent: int = PERCENT) -> DataFrame:
    """Groups of similar texts: key, n_shingles and component_id, the smallest key of the group.

    Two texts are linked if the sets of their word shingles (A-Z in lower case) share `percent` of
    their union or more; groups are what links connect. A text with fewer words than a shingle has
    one of all its words. A NULL text, or one without words, is linked with nothing. Keys are whole
    numbers; a row without one has no component. Rows with equal keys count as linked.

    Components are exact, but there are no links or numbers of links: texts that are already known to
    be in one component aren't compared again, so a large group costs no more than its size.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    spark = docs.sparkSession
    common = common_grams(docs, shingle, lower=True)
    shared = spark.sparkContext.broadcast((common, common_words(docs, lower=True), docs.count()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, frequent, texts = shared.value
        for batch in batches:
            for block in blocks(text_column(batch), lower=True):
                of, keys = _shingles(block, shingle, common, frequent)
                bounds = np.searchsorted(of, np.arange(len(block) + 1))
                level, length = _prefixes(keys, bounds, percent, texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(np.diff(bounds)),
                     pa.array(sums(mix(keys), bounds).view(np.int64)), pa.array(sums(mix(keys ^ _SALT), bounds).view(np.int64)),
                     pa.array(level), _lists(keys, bounds[:-1], length), _sketches(of, keys, np.diff(bounds))],
                    names=["doc", "n", "sum_1", "sum_2", "level", "prefix", "sketch"])

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, frequent, _ = shared.value
        for batch in batches:
            for block in blocks(text_column(batch), lower=True):
                of, keys = _shingles(block, shingle, common, frequent)
                bounds = np.searchsorted(of, np.arange(len(block) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)),
                     pa.array([keys[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], type=pa.binary())],
                    names=["doc", "value"])

    same = ["n", "sum_1", "sum_2"]
    found = written(docs.mapInArrow(describe, "doc bigint, n bigint, sum_1 bigint, sum_2 bigint, level bigint, prefix array<bigint>, sketch binary"), "prefixes")
    firsts = narrow(written(found.where("n > 0 AND doc IS NOT NULL").groupBy(*same).agg(F.min("doc").alias("copy_of")), "copies"))
    found = found.join(firsts, same, "left")

    # all prefix shingles that different texts share, each with the smallest text that has it
    ours = Window.partitionBy("token")
    text = F.struct("doc", "n", "level")
    # size of the largest text that can be similar if the shared shingles begin as late as here
    most = F.floor(F.lit(100 + percent) * (F.col("text.n") + F.col("text.level") - 1 - F.col("at")) / percent) - F.col("text.n")
    tokens = (found.where("doc = copy_of").select(text.alias("text"), F.posexplode("prefix").alias("at", "token"))
              .withColumn("most", most).drop("at")
              .withColumns({"pivot": F.min("text").over(ours), "last": F.max("text").over(ours)})
              .where("pivot.doc <> last.doc").drop("last"))
    tokens = written(tokens, "shared_shingles")

    n, m, level, other = (F.col(c) for c in ("x.n", "y.n", "x.level", "y.level"))
    share = lambda size: F.ceil(F.lit(percent) * size / 100)
    # all that two texts share is in both prefixes, or behind the one that ends first
    behind = F.greatest(share(n) - level, share(m) - other)
    in_prefixes = F.greatest(F.ceil(F.lit(percent) * (n + m) / (100 + percent)) - behind, F.least(level, other))

    def close(pairs: DataFrame, need: Column) -> DataFrame:
        """Of rows (x, y), one per shared shingle, the pairs that can be similar, with their hits."""
        return (pairs.where(100 * F.least(n, m) >= percent * F.greatest(n, m))
                .groupBy("x", "y").agg(F.count("*").alias("hits")).where(F.col("hits") >= need)
                .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"), "hits"))

    def verified(pairs: DataFrame) -> DataFrame:
        def members(rows: DataFrame) -> DataFrame:
            wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "compared")
            return rows.join(narrow(wanted), "doc", "left_semi")

        pairs = written(pairs.select("a", "b"), "pairs")
        sketches = members(found.where("doc = copy_of").select("doc", F.col("sketch").alias("value")))
        pairs = written(_passing(pairs, sketches, _may_be_similar, percent), "likely_pairs")
        sets = written(members(docs).mapInArrow(whole_sets, "doc bigint, value binary"), "sets")
        return written(_passing(pairs, sets, _are_similar, percent), "links")

    stars = close(tokens.where("text.doc > pivot.doc").select(F.col("pivot").alias("x"), F.col("text").alias("y")), in_prefixes)
    links = verified(stars.groupBy("b").agg(F.max_by("a", F.struct("hits", -F.col("a"))).alias("a")))

    # pairs across the components so far: per shingle, each text meets those of later components
    labels = narrow(connected(links))
    tokens = (tokens.drop("pivot").join(labels, F.col("text.doc") == F.col("node"), "left")
              .select("token", "text", "most", F.coalesce("root", "text.doc").alias("root"))
              .withColumns({"low": F.min("root").over(ours), "high": F.max("root").over(ours)})
              .where("low <> high").drop("low", "high"))
    tokens = written(tokens, "open_shingles")
    later = tokens.groupBy("token", F.col("root").alias("other")).agg(F.max("most").alias("largest"), F.min("text.n").alias("least"))
    right = tokens.select("token", F.col("root").alias("other"), F.col("text").alias("y"), F.col("most").alias("most_y"))
    pairs = (tokens.withColumnRenamed("text", "x").join(later, "token")
             .where("other > root AND x.n <= largest AND least <= most")
             .join(right, ["token", "other"]).where("x.n <= most_y AND y.n <= most"))
    labels = narrow(connected(links.unionByName(verified(close(pairs, F.least(level, other))))))
    return (found.join(labels, F.col("copy_of") == F.col("node"), "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", "copy_of", "doc").alias("component_id")))


def keep_first(docs: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """One document of each group, the first; of repeated rows with its key, the least one.

    Rows without a key are in no group and all stay.
    """
    later = written(groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_later")), "later_copies")
    again = written(groups.where(F.col(key) == F.col("component_id")).groupBy(F.col(key).alias("_again"))
                    .agg(F.count("*").alias("n")).where("n > 1").select("_again"), "repeated_keys")
    docs = docs.join(narrow(later), F.col(key) == F.col("_later"), "left_anti")
    if again.isEmpty():
        return docs
    once = (docs.join(narrow(again), F.col(key) == F.col("_again"), "left_semi")
            .groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*docs.columns)).alias("_row")).select("_row.*"))
    return docs.join(narrow(again), F.col(key) == F.col("_again"), "left_anti").unionByName(once)
