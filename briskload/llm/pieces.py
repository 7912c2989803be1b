"""SentencePiece encoding and decoding of whole columns by suffix-array matching.

Texts are cut where no piece of the vocabulary can span, and each distinct part is encoded once. The
parts of a batch, one after the other, get a suffix array in which a binary search finds all
occurrences of every piece. These are edges from a piece's start to its end. They are relaxed in
order of their ends: an edge holds if pair merging would leave its piece right after the last piece
of the best encoding up to its start. Exactly one edge holds at each end.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briskload.llm.words import blocks, span_hashes, text_column

SPACE = "▁"  # stands for a space in pieces
BLOCK = 2_000_000
AT_ONCE = 250_000  # characters of new parts that share a suffix array; their edges take many times the space
KNOWN_PARTS = 400_000
_NO_RANK = np.int64(1 << 40)


def merge(text: str, rank: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """The parts left when neighbours merge in order of rank, then from the left; and the last merge."""
    part, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
    heap: list[tuple[int, int, str]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(part) and (r := rank.get(part[i] + part[after[i]])) is not None:
            heapq.heappush(heap, (r, i, part[i] + part[after[i]]))

    for i in range(len(part) - 1):
        offer(i)
    last = None
    while heap:
        _, i, whole = heapq.heappop(heap)
        j = after[i]
        if not part[i] or j >= len(part) or part[i] + part[j] != whole:
            continue
        last = part[i], part[j]
        part[i], part[j], after[i] = whole, "", after[j]
        if after[i] < len(part):
            before[after[i]] = i
        offer(before[i])
        offer(i)
    return [p for p in part if p], last


@dataclass
class Vocabulary:
    """A BPE vocabulary with byte fallback, as arrays by piece number."""

    names: list[str]
    rank: dict[str, int]
    byte_ids: np.ndarray
    order: np.ndarray = field(init=False)  # rank of the merge that makes a piece; -1 for a character
    left: np.ndarray = field(init=False)
    right: np.ndarray = field(init=False)
    longest: int = field(init=False)  # characters of the longest piece, as a multiple of four

    def __post_init__(self) -> None:
        n = len(self.names)
        number = self.number = {p: i for i, p in enumerate(self.names) if p in self.rank}
        self.order, self.left, self.right = np.full(n + 1, -1, dtype=np.int64), np.arange(n + 1), np.arange(n + 1)
        symbols = sorted({c for p in number for c in p})
        self.symbol = np.ones(0x110000, dtype=np.uint16)  # 0 ends a part, 1 is any other character
        self.symbol[[ord(c) for c in symbols]] = np.arange(2, len(symbols) + 2)
        self.symbol[ord(" ")] = self.symbol[ord(SPACE)]
        self.single = np.full(len(symbols) + 2, n, dtype=np.int64)  # n: a character without a piece
        pairs, found, together = {}, [], set()
        for piece, i in number.items():
            if len(piece) == 1:
                self.single[self.symbol[ord(piece)]] = i
                continue
            together.update(piece)
            for cut in range(1, len(piece)):
                if piece[:cut] in number and piece[cut:] in number:
                    pairs[number[piece[:cut]] * (n + 1) + number[piece[cut:]]] = self.rank[piece]
            parts, last = merge(piece, self.rank)
            if parts == [piece] and SPACE * 2 not in piece:
                self.order[i], self.left[i], self.right[i] = self.rank[piece], number.get(last[0], n), number.get(last[1], n)
                found.append(i)
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in sorted(pairs)], dtype=np.int64)
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self._slot(self.pair_keys)] = True
        self.found = np.array(found, dtype=np.int64)
        self.sizes = np.array([len(self.names[i]) for i in found], dtype=np.int64)
        longest = self.longest = -(-max([4, *self.sizes.tolist()]) // 4) * 4
        padded = np.zeros((len(found), longest), dtype=np.uint16)
        for row, i in enumerate(found):
            padded[row, : self.sizes[row]] = self.symbol[[ord(c) for c in self.names[i]]]
        beyond = np.where(np.arange(longest) < self.sizes[:, None], padded, 0xFFFF).astype(np.uint16)
        self.low, self.high = ([_packed(x.ravel(), 16, 4)[4 * k :: longest] for k in range(longest // 4)] for x in (padded, beyond))
        # ASCII characters that no longer piece holds are parts of their own
        self.alone = np.array([b < 128 and chr(b) not in together and b != 0x20 for b in range(256)])

    @staticmethod
    def load(path: str | None = None) -> Vocabulary:
        """From a SentencePiece model file; by default piece_bpe_32k.model in TOKENIZER_DIR.

        The model must be of the BPE kind with byte fallback, an identity normalizer and a space
        put before the text.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        every = range(model.vocab_size())
        names = [model.id_to_piece(i) for i in every]
        usable = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        levels = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in usable}, reverse=True))}
        return Vocabulary(names, {names[i]: levels[model.get_score(i)] for i in usable},
                          np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]))

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).astype(np.int64)

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * (len(self.names) + 1) + b
        out = np.full(len(keys), _NO_RANK)
        some = np.flatnonzero(self.maybe[self._slot(keys)])
        at = np.minimum(np.searchsorted(self.pair_keys, keys[some]), len(self.pair_keys) - 1)
        hit = self.pair_keys[at] == keys[some]
        out[some[hit]] = self.pair_ranks[at[hit]]
        return out

    def stays_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece b next to piece a.

        The merges that made the two are undone, the latest first. If at some point the parts that
        touch would have merged before the merge just undone, the two don't occur side by side.
        """
        out = np.ones(len(a), dtype=bool)
        live, limit = np.arange(len(a)), np.full(len(a), _NO_RANK)
        while len(live):
            crossed = self._pair_rank(a, b) < limit
            out[live[crossed]] = False
            on = ~crossed & ((self.order[a] >= 0) | (self.order[b] >= 0))
            live, a, b = live[on], a[on], b[on]
            first = self.order[a] > self.order[b]
            limit = np.where(first, self.order[a], self.order[b] + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return out


def _packed(symbols: np.ndarray, bits: int, count: int) -> np.ndarray:
    """At each place the next `count` symbols as one number that sorts like them."""
    wide = np.concatenate([symbols, np.zeros(count - 1, dtype=symbols.dtype)]).astype(np.uint64)
    out = wide[: len(symbols)].copy()
    for k in range(1, count):
        out <<= np.uint64(bits)
        out |= wide[k : k + len(symbols)]
    return out


def _suffixes(symbols: np.ndarray, longest: int) -> np.ndarray:
    """The suffix array, by as many symbols as the longest piece has; their sorted length doubles."""
    used = np.bincount(symbols, minlength=1) > 0
    dense = (np.cumsum(used) - 1)[symbols]
    bits = max(1, int(used.sum() - 1).bit_length())
    span = min(64 // bits, longest)
    keys = _packed(dense, bits, span)
    while span < longest:
        rank = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        keys = rank << np.uint64(32)
        keys[: max(len(rank) - span, 0)] |= rank[span:] + np.uint64(1)
        span *= 2
    return np.argsort(keys)


def _search(order: np.ndarray, four: np.ndarray, wanted: list[np.ndarray], equal: bool) -> np.ndarray:
    """How many suffixes sort before each wanted string, or also equal it, by binary search."""
    low, high = np.zeros(len(wanted[0]), dtype=np.int64), np.full(len(wanted[0]), len(order))
    last = len(four) - 1
    for _ in range(len(order).bit_length()):
        mid = (low + high) // 2
        open_ = low < high
        at = order[np.minimum(mid, len(order) - 1)]
        less, same = np.zeros(len(at), dtype=bool), open_.copy()
        for k, own in enumerate(wanted):
            have = four[np.minimum(at + 4 * k, last)]  # the last symbol ends a part
            less |= same & (have < own)
            same &= have == own
        less |= same & equal
        low, high = np.where(less, mid + 1, low), np.where(open_ & ~less, mid, high)
    return low


def _encode_parts(vocabulary: Vocabulary, text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of parts that lie one after the other in text: all of them, and how many each has."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    starts = np.cumsum(sizes + 1) - sizes - 1  # with one symbol between parts
    offset = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    where = np.repeat(starts, sizes) + offset
    symbols = np.zeros(len(codes) + len(sizes), dtype=np.uint16)
    symbols[where] = vocabulary.symbol[codes]
    order, four = _suffixes(symbols, vocabulary.longest), _packed(symbols, 16, 4)
    low, high = _search(order, four, vocabulary.low, False), _search(order, four, vocabulary.high, True)
    times = high - low
    ends = np.cumsum(times)
    at = order[np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + times, times)]
    piece = np.concatenate([vocabulary.single[symbols[where]], np.repeat(vocabulary.found, times)])
    start = np.concatenate([where, at])
    size = np.concatenate([np.ones(len(where), dtype=np.int64), np.repeat(vocabulary.sizes, times)])
    begin = np.zeros(len(symbols) + 1, dtype=np.int64)
    begin[where] = offset
    reach = begin[start] + size

    by_end = np.argsort(reach.astype(np.uint16) if len(reach) and reach.max() < 1 << 16 else reach, kind="stable")
    groups = np.concatenate([[0], np.cumsum(np.bincount(reach))])
    last, back = np.zeros(len(symbols) + 1, dtype=np.int64), np.zeros(len(symbols) + 1, dtype=np.int64)
    none = len(vocabulary.names)
    width = np.ones(len(symbols) + 1, dtype=np.int64)  # bytes of a character without a piece
    width[where] = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
    count = np.zeros(len(symbols) + 1, dtype=np.int64)
    for a, b in zip(groups[:-1], groups[1:], strict=True):
        edge = by_end[a:b]
        s, p = start[edge], piece[edge]
        inner = np.flatnonzero(begin[s] > 0)
        holds = np.ones(len(edge), dtype=bool)
        holds[inner] = vocabulary.stays_apart(last[s[inner]], p[inner])
        s, p, e = s[holds], p[holds], s[holds] + size[edge[holds]]
        last[e], back[e] = p, s
        count[e] = np.where(begin[s] > 0, count[s], 0) + np.where(p == none, width[s], 1)

    total = count[starts + sizes]
    base = np.cumsum(total) - total
    out = np.zeros(int(total.sum()), dtype=np.int32)
    code = np.zeros(len(symbols) + 1, dtype=np.uint32)
    code[where] = codes
    at, part = starts + sizes, np.arange(len(sizes))
    while len(at):
        p, s = last[at], back[at]
        known = p != none
        out[(base[part] + count[at] - 1)[known]] = p[known]
        for i in np.flatnonzero(~known):
            raw = chr(code[s[i]]).encode()
            end = base[part[i]] + count[at[i]]
            out[end - len(raw) : end] = vocabulary.byte_ids[list(raw)]
        on = s > starts[part]
        at, part = s[on], part[on]
    return out, total


class KnownParts:
    """Encoded parts by hash. Common ones come back in every batch, so they are kept, up to a limit."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts = self.sizes = np.zeros(0, dtype=np.int64)
        self.pieces = np.zeros(0, dtype=np.int32)

    def add(self, keys: np.ndarray, texts: list[str]) -> None:
        """Encodes new parts; the keys are their hashes."""
        # runs of spaces merge at equal rank, from the left, which the edges can't tell
        runs = np.array([t.startswith("  ") for t in texts], dtype=bool)
        plain = [t for t, r in zip(texts, runs, strict=True) if not r]
        lengths = np.array([len(t) for t in plain], dtype=np.int64)
        group = np.cumsum(lengths) // AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(plain)]
        encoded = [_encode_parts(self.vocabulary, "".join(plain[a:b]), lengths[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b]
        own = [_encode_run(self.vocabulary, t) for t, r in zip(texts, runs, strict=True) if r]
        sizes = np.concatenate([*(total for _, total in encoded), [len(x) for x in own]]).astype(np.int64)
        keys = np.concatenate([self.keys, keys[~runs], keys[runs]])
        order = np.argsort(keys)
        self.starts = np.concatenate([self.starts, len(self.pieces) + np.cumsum(sizes) - sizes])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.pieces = np.concatenate([self.pieces, *(found for found, _ in encoded), *(np.array(x, dtype=np.int32) for x in own)])
        self.keys = keys[order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


def _encode_run(vocabulary: Vocabulary, text: str) -> list[int]:
    out: list[int] = []
    for part in merge(text.replace(" ", SPACE), vocabulary.rank)[0]:
        out += [vocabulary.number[part]] if part in vocabulary.number else vocabulary.byte_ids[list(part.encode())].tolist()
    return out


def encode_column(known: KnownParts, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: the first text's number, all pieces, and where each text's begin."""
    spaced = pc.replace_substring(column, SPACE, " ")
    spaced = pc.if_else(pc.equal(pc.binary_length(spaced), 0), "", pc.binary_join_element_wise("", spaced, " "))
    for block in blocks(spaced, size=BLOCK):
        data = block.data
        space, alone = data == 0x20, known.vocabulary.alone[data]
        new = space | alone
        new[1:] &= ~space[:-1] | alone[1:]
        new[1:] |= alone[:-1]
        new[block.bounds[:-1][block.bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, first, part = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(known.keys) + len(keys) > KNOWN_PARTS:
            known.clear()
        missing = np.flatnonzero(known.find(keys) < 0)
        if len(missing):
            raw = data.tobytes()
            known.add(keys[missing], [raw[a:b].decode() for a, b in zip(starts[first[missing]], ends[first[missing]], strict=True)])
        place = known.find(keys)[part]
        size = known.sizes[place]
        last = np.cumsum(size)
        at = np.arange(last[-1] if len(last) else 0) + np.repeat(known.starts[place] - last + size, size)
        yield block.first, known.pieces[at], np.concatenate([[0], last])[np.searchsorted(starts, block.bounds)]


class Decoder:
    """Pieces back to text: the bytes of all pieces in one buffer."""

    def __init__(self, vocabulary: Vocabulary):
        byte = {int(p): bytes([b]) for b, p in enumerate(vocabulary.byte_ids)}
        parts = [byte.get(i, n.replace(SPACE, " ").encode() if n in vocabulary.rank else b"") for i, n in enumerate(vocabulary.names)]
        self.size = np.array([len(p) for p in parts], dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(parts), dtype=np.uint8)

    def texts(self, pieces: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """One text per range of pieces; the space put before a text is taken away."""
        size = self.size[pieces]
        ends = np.cumsum(size)
        data = self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[pieces] - ends + size, size)]
        offsets = np.concatenate([[0], ends])[bounds].astype(np.int32)
        whole = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        if len(whole) and not _valid(whole):
            whole = pa.array([x.decode(errors="replace").encode() for x in whole.to_pylist()], type=pa.binary())
        return pc.replace_substring_regex(whole.cast(pa.string()), "^ ", "")


def _valid(column: pa.Array) -> bool:
    try:
        column.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every whole text: key, pieces, n_pieces and exact.

    The pieces are those of the SentencePiece library. `exact` says whether they decode to the same
    text; only a text that holds the character U+2581 itself doesn't. A NULL or empty text has no
    pieces. Rows are encoded alone; other columns don't matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # kept by the Python worker from task to task, like the vocabulary itself
        known = shared.value.__dict__.setdefault("known", KnownParts(shared.value))
        decoder = Decoder(shared.value)
        for batch in batches:
            column = text_column(batch)
            for first, pieces, bounds in encode_column(known, column):
                own = column.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(own)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(pieces)),
                     pa.array(np.diff(bounds)), pc.equal(decoder.texts(pieces, bounds), own.cast(pa.string()))],
                    names=[batch.schema.names[0], "pieces", "n_pieces", "exact"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key), F.col(text).alias("text"))
            .mapInArrow(encode, f"`{key}` {kind}, pieces array<int>, n_pieces bigint, exact boolean"))


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """The texts of piece lists: key and text. NULL and empty lists give the empty text.

    Byte pieces that don't form a character give U+FFFD; control pieces give nothing.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            lists = batch.column(1)
            bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), decoder.texts(flat, bounds)], names=[batch.schema.names[0], "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(F.col(key), F.col(pieces).alias("pieces")).mapInArrow(decode, f"`{key}` {kind}, text string")
