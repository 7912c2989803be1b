"""Substring dedup: passages that an earlier document already holds, found with FM-indexes.

Every window of words has an anchor: the n-gram in it that comes first in an order with common
ones last. Equal windows have equal anchors, so only stretches whose anchor occurs in two documents or more
are compared, and each shard holds all stretches of its anchors. A shard's
distinct stretches are indexed in blocks of ten words. Backward search over the index then gives, for every
place of the stretches streamed past it, how many blocks match and the first document that has them;
places that reach the length of a window are reported.

A text that many documents quote has other words around it in each, and so many different stretches at
its ends. Where an anchor has too many, its stretches are first cut down to the windows that occur in
other documents too, which leaves few different ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briskload.llm.common import common_grams, ranked
from briskload.llm.fmindex import FMIndex
from briskload.llm.tables import narrow, written
from briskload.llm.words import Block, blocks, mix, ngram_hashes, sums, text_column, word_hashes

STEP = 10  # words of an indexed block
BLOCKS = 5  # blocks of a window
WINDOW = STEP * BLOCKS
ANCHOR = 8
SHARD_WORDS = 600_000
CROWDED = 2_000  # different stretches of an anchor from which on they are cut down
FILTER_BITS = 27  # the filter of repeated anchors has 2 ** 27 bits at any size of the corpus
_STRETCH = "doc bigint, start bigint, anchor bigint, words binary"


def _anchors(block: Block, common: tuple[np.ndarray, np.ndarray], words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with one anchor: their first window, how many there are, and the anchor."""
    total = len(words)
    if total < WINDOW:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),)
    least, span, reach = ranked(ngram_hashes(words, ANCHOR), common), 1, WINDOW - ANCHOR + 1
    while span < reach:
        more = min(span, reach - span)
        least = np.minimum(least[:-more], least[more:])
        span += more
    text = block.text_of_word()
    whole = text[: total - WINDOW + 1] == text[WINDOW - 1 :]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1 : len(least)] != text[: len(least) - 1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(least))
    # the last windows of a text reach into the next one
    fits = np.concatenate([[0], np.cumsum(whole)])
    count = fits[ends] - fits[starts]
    some = count > 0
    return starts[some], count[some], least[starts[some]]


def _repeated_anchors(anchors: DataFrame) -> np.ndarray:
    """A bit, by the low digits of an anchor, for those that occur in more than one document."""
    slot = F.col("anchor").bitwiseAND((1 << FILTER_BITS) - 1)
    found = (anchors.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low <> high")
             .select(F.shiftright(slot, 5).alias("word"), F.expr("shiftleft(1L, CAST(anchor & 31 AS INT))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << FILTER_BITS - 5, dtype=np.uint32)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy().astype(np.uint32)
    return out


def _marked(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Which anchors have a bit among the repeated ones."""
    slot = anchors & np.uint64((1 << FILTER_BITS) - 1)
    return bits[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32) & 1 == 1


def _windows(stretches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the stretches, each of which ends with an empty word: stretch, place and hash."""
    size = np.array([len(s) for s in stretches], dtype=np.int64)
    of = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
    keys = ngram_hashes(mix(np.concatenate(stretches).astype(np.uint64) + np.uint64(1)), WINDOW) if stretches else np.zeros(0, dtype=np.uint64)
    whole = np.flatnonzero(at < size[of] - WINDOW)
    return of[whole], at[whole], keys[whole]


def _cut_down(crowded: DataFrame) -> DataFrame:
    """The parts of stretches (doc, start, anchor, words) whose windows occur in more than one document."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, _, keys = _windows([np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in batch.column("words")])
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(of)), pa.array(keys.view(np.int64))], names=["doc", "anchor"])

    repeated = crowded.sparkSession.sparkContext.broadcast(_repeated_anchors(crowded.mapInArrow(windows, "doc bigint, anchor bigint")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretches = [np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in batch.column("words")]
            of, at, keys = _windows(stretches)
            some = _marked(repeated.value, keys)
            of, at = of[some], at[some]
            new = np.ones(len(of), dtype=bool)
            new[1:] = (of[1:] != of[:-1]) | (at[1:] != at[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(of))[: len(first)] - 1
            own = pa.array(of[first])
            words = [stretches[i][a : b + WINDOW].tobytes() + bytes(4) for i, a, b in zip(of[first], at[first], at[last], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(own), pa.array(batch.column("start").to_numpy()[of[first]] + at[first]),
                 batch.column("anchor").take(own), pa.array(words, type=pa.binary())], names=["doc", "start", "anchor", "words"])

    return crowded.mapInArrow(cut, _STRETCH).withColumn("content", F.xxhash64("words"))


def _first_holders(stretches: list[np.ndarray], owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of windows: its stretch, first and last window, and the first document that has them."""
    size = np.array([len(s) for s in stretches])  # each ends with an empty word
    of = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
    words = mix(np.concatenate(stretches).astype(np.uint64) + np.uint64(1))
    grams = np.concatenate([ngram_hashes(words, STEP), np.zeros(STEP - 1, dtype=np.uint64)])
    symbols = np.unique(grams, return_inverse=True)[1] + 1
    symbols[at >= size[of] - STEP] = 0  # these blocks hold the empty word
    line = np.lexsort((at, at % STEP, of))  # blocks that follow each other without overlap are neighbours
    holders, rank = np.unique(owner, return_inverse=True)
    index = FMIndex(symbols[line], rank[of[line]], BLOCKS)

    window = np.flatnonzero(at < size[of] - WINDOW)
    first, live = rank[of[window]], np.arange(len(window))
    symbol = symbols[window + STEP * (BLOCKS - 1)]
    low, high = index.starts[symbol], index.starts[symbol + 1]
    for block in range(BLOCKS - 2, -1, -1):
        more = high - low > 1  # else only this place has what matched so far
        live = live[more]
        low, high = index.extend(symbols[window[live] + STEP * block], low[more], high[more])
    first[live] = rank[of[line[index.order[low]]]]
    new = np.ones(len(window), dtype=bool)
    new[1:] = (first[1:] != first[:-1]) | (of[window[1:]] != of[window[:-1]])
    runs = np.flatnonzero(new)
    last = np.append(runs[1:], len(window)) - 1
    return of[window[runs]], at[window[runs]], at[window[last]], holders[first[runs]]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers for all stretches of a partition; anchors come in order, and a shard holds whole ones."""
    waiting: list[pa.RecordBatch] = []
    words = 0

    def answer(rows: pa.Table) -> pa.RecordBatch:
        stretches = [np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in rows.column("words")]
        of, a, b, first = _first_holders(stretches, rows.column("owner").to_numpy())
        content = rows.column("content").to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(content[of]), pa.array(a), pa.array(b), pa.array(first)],
                                          names=["content", "from", "to", "first"])

    for batch in batches:
        waiting.append(batch)
        words += batch.column(batch.schema.get_field_index("words")).nbytes // 4
        if words < SHARD_WORDS:
            continue
        rows = pa.Table.from_batches(waiting)
        anchor = rows.column("anchor").to_numpy()
        whole = int(np.searchsorted(anchor, anchor[-1]))
        if whole:
            yield answer(rows.slice(0, whole))
            rows = rows.slice(whole)
        waiting, words = rows.to_batches(), rows.column("words").nbytes // 4
    if sum(b.num_rows for b in waiting):
        yield answer(pa.Table.from_batches(waiting))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that touch or overlap become one."""
    for batch in batches:
        out = []
        for spans in batch.column("spans"):
            own: list[dict[str, int]] = []
            for span in sorted(spans.as_py(), key=lambda s: s["a"]):
                if own and span["a"] <= own[-1]["b"]:
                    own[-1]["b"] = max(own[-1]["b"], span["b"])
                else:
                    own.append(span)
            out.append(own)
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(out, type=batch.schema.field("spans").type)], names=["doc", "spans"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """From columns doc and text: doc and its words in windows that a document with a smaller number has.

    Column `spans` lists the first and one past the last word of each passage, in order. A document
    without such words has no row.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.where("doc IS NOT NULL")
    common = context.broadcast(common_grams(docs, ANCHOR, lower=False))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch)):
                starts, _, anchor = _anchors(block, common.value, word_hashes(block))
                text = pa.array(block.first + block.text_of_word()[starts])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(text), pa.array(anchor.view(np.int64))], names=["doc", "anchor"])

    repeated = context.broadcast(_repeated_anchors(docs.mapInArrow(anchors, "doc bigint, anchor bigint")))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch)):
                words = word_hashes(block)
                starts, count, anchor = _anchors(block, common.value, words)
                some = _marked(repeated.value, anchor)
                starts, ends, anchor = starts[some], (starts + count)[some] + WINDOW - 1, anchor[some]
                small, text = (words >> np.uint64(32)).astype(np.uint32), block.text_of_word()[starts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(block.first + text)), pa.array(starts - block.word_bounds[text]),
                     pa.array(anchor.view(np.int64)),
                     pa.array([small[a:b].tobytes() + bytes(4) for a, b in zip(starts, ends, strict=True)], type=pa.binary())],
                    names=["doc", "start", "anchor", "words"])

    found = written(docs.mapInArrow(stretches, _STRETCH).withColumn("content", F.xxhash64("words")), "stretches")
    often = written(found.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).select("anchor"), "frequent_anchors")
    crowded = written(found.select("anchor", "content").join(narrow(often), "anchor", "left_semi").distinct()
                      .groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).select("anchor"), "crowded_anchors")
    if not crowded.isEmpty():
        crowded = narrow(crowded)
        few = _cut_down(found.join(crowded, "anchor", "left_semi"))
        found = found.join(crowded, "anchor", "left_anti").unionByName(written(few, "shorter_stretches"))
    runs = (found.groupBy("anchor", "content").agg(F.min("doc").alias("owner"), F.first("words").alias("words"))
            .repartition("anchor").sortWithinPartitions(F.expr("anchor"))
            .mapInArrow(_search, "content bigint, from bigint, to bigint, first bigint"))
    return (found.select("doc", "start", "content").join(runs, "content").where("first < doc")
            .groupBy("doc").agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("a"),
                                                        (F.col("start") + F.col("to") + WINDOW).alias("b"))).alias("spans"))
            .mapInArrow(_merged, "doc bigint, spans array<struct<a:bigint,b:bigint>>"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kept words of each text, joined by one space."""
    for batch in batches:
        spans = batch.column(batch.schema.get_field_index("spans"))
        for block in blocks(text_column(batch)):
            edge = np.zeros(len(block.starts) + 1, dtype=np.int64)
            for i in np.flatnonzero(spans.slice(block.first, len(block)).is_valid().to_numpy(zero_copy_only=False)):
                for span in spans[block.first + int(i)].as_py():
                    edge[block.word_bounds[i] + span["a"]] += 1
                    edge[block.word_bounds[i] + span["b"]] -= 1
            kept = np.cumsum(edge[:-1]) == 0
            left = sums(kept.astype(np.int64), block.word_bounds)
            # each kept word with the separator after it, but for the last one of a text
            starts, ends = block.starts[kept], block.ends[kept].copy()
            bounds = np.concatenate([[0], np.cumsum(left)])
            more = np.ones(len(ends), dtype=np.int64)
            more[bounds[1:][left > 0] - 1] = 0
            data = block.data.copy()
            data[ends[more > 0]] = 0x20
            mask = np.zeros(len(data) + 1, dtype=np.int8)
            np.add.at(mask, starts, 1)
            np.add.at(mask, ends + more, -1)
            inside = np.cumsum(mask[:-1], dtype=np.int8) > 0
            offsets = np.concatenate([[0], np.cumsum(inside)])[block.bounds].astype(np.int32)
            texts = pa.Array.from_buffers(pa.string(), len(block), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array(block.counts()), pa.array(block.counts() - left), texts],
                names=["doc", "n_words", "n_removed", "text"])


def drop_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the passages of 50 words or more that a document with a smaller key has.

    Returns key, n_words, n_removed and text, the kept words joined by one space. Whatever is
    removed, windows are compared as they stand in the input. A NULL text or one without words gives
    the empty text. Keys are whole numbers; a row without one keeps all its words and takes part in
    no comparison, and rows with equal keys don't remove each other's words.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    spans = narrow(written(repeated_passages(docs), "passages"))
    return (docs.join(spans, "doc", "left").mapInArrow(_without, "doc bigint, n_words bigint, n_removed bigint, text string")
            .withColumnRenamed("doc", key))
