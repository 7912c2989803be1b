"""Phrases whose words go together, mined from a sample and confirmed by exact counts.

A sample of the documents proposes the phrases that may be frequent. One pass over all documents then
counts these and their border: the phrases that weren't proposed but whose shorter parts all were.
Where a phrase of the border turns out frequent, longer ones may be too, so further passes count
what it opens up, until nothing new is frequent. The sample decides how many passes there are, not
what is found. At last each frequent phrase is named by one of the tasks that counted it.

Known phrases are kept in a bit filter of bounded size. In a very large corpus it lets more phrases
through, which are counted for nothing; counts and results stay exact. Phrases are told apart by
hashes of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from briskload.llm.tables import narrow, written
from briskload.llm.words import Block, blocks, mix, ngram_hashes, runs, span_hashes, text_column

LEAST = 100
LONGEST = 5
TOP = 2000
SAMPLE = 16  # one in so many documents proposes phrases
SAMPLE_MARGIN = 3  # a phrase is proposed at this part of the count that a frequent one has in the sample
FILTER_BITS = 27  # a filter has two to this power of bits at most, and 32 for each phrase if these suffice
COUNT_AT_ONCE = 3_000_000
NO_LANGUAGE = "und"
_SPREAD = 255  # phrases are named by up to so many tasks and one
_TASK_STEP = 0x27D4EB2F17
_PARTS = 64  # of each language's phrases, for its top list
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False


class _Phrases:
    """The words of a block, and the hashes of its phrases of any length; languages have their own."""

    def __init__(self, block: Block, languages: pa.Array):
        self.block = block
        self.text, self.starts, self.ends = runs(block, _WORD)
        # equal for words with neither a break nor the end of a text between them
        self.piece = np.cumsum(_BREAK[block.data])[self.starts] + self.text if len(self.starts) else self.text
        own = languages.slice(block.first, len(block)).dictionary_encode()
        names = b"".join(x.encode() for x in own.dictionary.to_pylist())
        sizes = np.cumsum([0, *(len(x.encode()) for x in own.dictionary.to_pylist())])
        self.names, self.language = own.dictionary.to_pylist(), own.indices.to_numpy()
        salt = span_hashes(np.frombuffer(names, dtype=np.uint8), sizes[:-1], sizes[1:])
        self.words = mix(span_hashes(block.data, self.starts, self.ends) + salt[self.language[self.text]])

    def hashes(self, n: int) -> np.ndarray:
        return ngram_hashes(self.words, n)

    def whole(self, n: int) -> np.ndarray:
        """Which phrases of n words lie within one piece."""
        last = max(len(self.words) - n + 1, 0)
        return self.piece[:last] == self.piece[n - 1 : n - 1 + last]

    def phrase(self, at: int, n: int) -> str:
        words = (self.block.data[a:b].tobytes() for a, b in zip(self.starts[at : at + n], self.ends[at : at + n], strict=True))
        return b" ".join(words).decode()

    def open(self, known: np.ndarray, n: int) -> np.ndarray:
        """Which phrases of n words have both of their parts of n - 1 words among the known ones."""
        return self.whole(n) & known[:-1] & known[1:] if len(known) else known


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are in the filter, as all that were put there are; of others hardly any."""
    size = (8 * len(bits)).bit_length() - 1
    mask = np.uint64((1 << size) - 1)
    at = keys & mask
    found = bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
    at = keys[found] >> np.uint64(size) & mask
    found[found] = bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
    return found


def _filter(keys: DataFrame) -> np.ndarray:
    """A filter of the column `key` of a written table; the executors make its parts."""
    size = min(max(16, keys.count().bit_length() + 5), FILTER_BITS)
    mask = (1 << size) - 1
    places = keys.select(F.explode(F.expr(f"array(key & {mask}L, shiftrightunsigned(key, {size}) & {mask}L)")).alias("at"))
    parts = (places.groupBy(F.expr("bitmap_bucket_number(at + 1)").alias("part"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(at + 1))").alias("bits")).toArrow())
    bits = np.zeros((1 << size) // 8, dtype=np.uint8)
    for part, own in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist(), strict=True):
        bits[(part - 1) * len(own) : part * len(own)] = np.frombuffer(own, dtype=np.uint8)
    return bits


def _counts(docs: DataFrame, longest: int, known: np.ndarray | None, before: np.ndarray | None) -> DataFrame:
    """key, n and proposed of all phrases that the known ones open up, but not those counted before.

    `turn` is the least of the numbers of the tasks that saw the phrase, each mixed with its key. Single words are open from the start. Without a filter, parts that repeat in a few millions of
    words open up a phrase.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = shared.value
        task = np.uint64(TaskContext.get().partitionId())
        waiting: list[np.ndarray] = []
        size = 0

        def found() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            proposed = _has(known, keys) if known is not None else np.ones(len(keys), dtype=bool)
            turn = (keys & np.uint64(_SPREAD) ^ task).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), pa.array(proposed), pa.array(turn)],
                                              names=["key", "n", "proposed", "turn"])

        for batch in batches:
            for block in blocks(text_column(batch), lower=True):
                phrases = _Phrases(block, text_column(batch, "lang"))
                new = np.ones(len(phrases.words), dtype=bool)
                old = np.full(len(new), before is not None)
                for n in range(1, longest + 1):
                    keys = phrases.hashes(n)
                    if n > 1:
                        new, old = phrases.open(new, n), phrases.open(old, n)
                    if not new.any():
                        break
                    waiting.append(keys[new & ~old])
                    size += len(waiting[-1])
                    own = keys[new]
                    if known is None:
                        values, place, times = np.unique(own, return_inverse=True, return_counts=True)
                        new[new] = (times > 1)[place]
                    else:
                        new[new] = _has(known, own)
                        if before is not None:
                            old[old] = _has(before, keys[old])
                if size >= COUNT_AT_ONCE:
                    yield found()
                    waiting, size = [], 0
        if waiting:
            yield found()

    return (docs.mapInArrow(count, "key bigint, n bigint, proposed boolean, turn int")
            .groupBy("key").agg(F.sum("n").alias("n"), F.bool_or("proposed").alias("proposed"), F.min("turn").alias("turn")))


def _names(docs: DataFrame, longest: int, frequent: np.ndarray, wanted: np.ndarray, own: bool) -> DataFrame:
    """key, lang and phrase of the wanted ones of the frequent phrases, and n words of each lang without a key.

    With `own`, the wanted keys are mixed with the number of the task that shall name them.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, wanted))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, wanted = shared.value
        salt = np.uint64(TaskContext.get().partitionId() * _TASK_STEP if own else 0)
        done: set[int] = set()
        words: dict[str, int] = {}

        def found(rows: list[tuple]) -> pa.RecordBatch:
            kinds = {"key": pa.int64(), "lang": pa.string(), "phrase": pa.string(), "n": pa.int64()}
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds.values(), strict=True)],
                                              names=list(kinds))

        for batch in batches:
            for block in blocks(text_column(batch), lower=True):
                phrases = _Phrases(block, text_column(batch, "lang"))
                if not len(phrases.words):
                    continue
                for i, n in enumerate(np.bincount(phrases.language[phrases.text], minlength=len(phrases.names)).tolist()):
                    words[phrases.names[i]] = words.get(phrases.names[i], 0) + n
                known = np.ones(len(phrases.words), dtype=bool)
                rows = []
                for n in range(1, longest + 1):
                    known = phrases.open(known, n) if n > 1 else known
                    at = np.flatnonzero(known)
                    keys = phrases.hashes(n)[at]
                    inside = _has(frequent, keys)
                    known[at] = inside
                    at, keys = at[inside], keys[inside]
                    mine = _has(wanted, keys ^ salt)
                    keys, first = np.unique(keys[mine], return_index=True)
                    for key, place in zip(keys.view(np.int64).tolist(), at[mine][first].tolist(), strict=True):
                        if key not in done:
                            done.add(key)
                            rows.append((key, phrases.names[phrases.language[phrases.text[place]]], phrases.phrase(place, n), None))
                if rows:
                    yield found(rows)
                if len(done) >= COUNT_AT_ONCE // 10:
                    done = set()
        if words:
            yield found([(None, lang, "", n) for lang, n in words.items()])

    return docs.mapInArrow(name, "key bigint, lang string, phrase string, n bigint")


def _turns(counted: DataFrame) -> DataFrame:
    """The key of each phrase, mixed with the number of the task that shall name it."""
    return counted.select(F.expr(f"key ^ (CAST(turn ^ CAST(key & {_SPREAD} AS int) AS bigint) * {_TASK_STEP}L)").alias("key"))


def _named(docs: DataFrame, longest: int, counted: DataFrame, frequent: np.ndarray) -> DataFrame:
    """lang, phrase and n of all counted phrases; the empty phrase has the number of words."""
    seen = written(_names(docs, longest, frequent, _filter(_turns(counted)), own=True), "phrase_names")
    names = seen.where("key IS NOT NULL").select("key", "lang", "phrase")
    missing = written(counted.select("key").join(names, "key", "left_anti"), "phrases_without_names")
    if not missing.isEmpty():
        # the rows were dealt to other tasks than before
        rest = written(_names(docs, longest, frequent, _filter(missing), own=False), "further_phrase_names")
        names = names.unionByName(rest.where("key IS NOT NULL").select("key", "lang", "phrase"))
    words = seen.where("key IS NULL").groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.lit("").alias("phrase"), "n")
    return counted.select("key", "n").join(names.dropDuplicates(["key"]), "key").select("lang", "phrase", "n").unionByName(words)


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, key: str = "doc_id", text: str = "text",
                     lang: str = "lang", sample: int = SAMPLE) -> DataFrame:
    """lang, phrase and n of all phrases of 1 to `longest` words found `least` times or more in a language.

    A-Z count as a-z. Words are parted by spaces and tabs; no phrase goes across one of .,;:!? or the
    end of a line. Overlapping occurrences count each. The row of the empty phrase has the number of
    words of its language. A NULL language is `und`; a NULL text is empty. Repeated rows count each.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    some = docs.where(F.pmod(F.xxhash64("key"), F.lit(sample)) == 0)
    docs = docs.select("lang", "text")
    proposed = _counts(some.select("lang", "text"), longest, None, None).where(F.col("n") >= max(2, least // (sample * SAMPLE_MARGIN)))
    known, before, counted = _filter(written(proposed.select("key"), "proposed_phrases")), None, None
    while True:
        found = written(_counts(docs, longest, known, before).where(F.col("n") >= least), "frequent_phrases")
        counted = found if counted is None else counted.unionByName(found)
        frequent = _filter(counted)
        if found.where("NOT proposed").isEmpty():
            break
        # parts of frequent phrases are frequent, so from here on only these open up others
        known, before = frequent, known
    return written(_named(docs, longest, counted, frequent), "named_phrases")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, key: str = "doc_id",
                 text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> DataFrame:
    """Each language's phrases of two words or more that are most common beyond chance.

    Cut in two, a phrase of count a whose parts have counts l and r, among n words, scores
    floor(1000 * a * n / (l * r)). Its lowest cut counts, the first of equals. A phrase that is always
    part of a longer frequent one is left out. Returns lang, rank (from 1), phrase, a, l, r, n and
    score for the `top` of each language, by score, then a, then phrase. See `frequent_phrases` for
    words, NULLs and repeated rows.
    """
    found = frequent_phrases(docs, least, longest, key, text, lang, sample)
    counts = found.where("phrase <> ''")
    words = F.broadcast(found.where("phrase = ''").select("lang", F.col("n").alias("words")))  # one row per language
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")).where("size(w) > 1")
    # the longer phrases of a phrase have at most its count, and one word more is enough to see it
    covered = (phrases.where("size(w) > 2").select("lang", "a", F.explode(F.expr(
        "array(array_join(slice(w, 1, size(w) - 1), ' '), array_join(slice(w, 2, size(w) - 1), ' '))")).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.expr("""transform(sequence(1, size(w) - 1), k -> named_struct('k', k,
        'first', array_join(slice(w, 1, k), ' '), 'rest', array_join(slice(w, k + 1, size(w)), ' ')))""")).alias("cut"))
    first, rest = (narrow(counts.select(F.col("lang"), F.col("phrase").alias(part), F.col("n").alias(n))) for part, n in (("first", "l"), ("rest", "r")))
    score = "(CAST(1000 * a AS decimal(19,0)) * CAST(words AS decimal(19,0))) div (CAST(l AS decimal(19,0)) * CAST(r AS decimal(19,0)))"
    scored = (cuts.select("lang", "phrase", "a", "cut.*").join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(words, "lang")
              .groupBy("lang", "phrase").agg(F.min(F.struct(F.expr(score).alias("score"), "k", "a", "l", "r", "words")).alias("best"))
              .join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < best.a")
              .select("lang", "phrase", "best.a", "best.l", "best.r", F.col("best.words").alias("n"), "best.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)))
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    return (scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
