"""Words of Arrow text columns as numpy arrays: boundaries, hashes and n-gram hashes.

A word is a run of characters other than space and the ASCII controls tab to carriage return.
Those separators are single bytes in UTF-8 and never part of another character, so everything
works on the column's own byte buffer. Texts are taken in blocks of bounded size, one text at least.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_LONG = 64  # words of more bytes are hashed one by one
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_MUL = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The column as a string array; NULL becomes the empty text."""
    column = batch.column(batch.schema.get_field_index(name))
    return column.fill_null("") if column.null_count else column


class Block:
    """Some consecutive texts of a column.

    data: their UTF-8 bytes. bounds: where each text begins, and the end. first: the number of the
    first text in the column. starts, ends: bytes of each word. word_bounds: the words of text i are
    word_bounds[i] up to word_bounds[i + 1].
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int, lower: bool):
        self.data, self.bounds, self.first = (_LOWER[data] if lower else data), bounds, first
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = ~_SEPARATOR[data]
        edge = np.diff(inside)
        # texts touch each other in the buffer, so a word also ends where its text does
        cut = bounds[1:-1]
        cut = np.unique(cut[(cut > 0) & (cut < len(data))])
        cut = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]
        self.starts, self.ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if len(cut):
            self.starts = np.sort(np.concatenate([self.starts, cut]))
            self.ends = np.sort(np.concatenate([self.ends, cut]))
        self.word_bounds = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.word_bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.counts())


def blocks(column: pa.Array, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column in blocks of about `size` bytes; lower turns A-Z into a-z."""
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + size, side="right")) - 1)
        b = min(b, len(column))
        yield Block(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], a, lower)
        a = b


def runs(block: Block, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of each run of bytes of a kind (256 flags); a run ends where its text does."""
    inside = np.zeros(len(block.data) + 2, dtype=np.int8)
    inside[1:-1] = kind[block.data]
    edge = np.diff(inside)
    cut = np.unique(block.bounds[1:-1])
    cut = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]
    starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), cut]))
    ends = np.sort(np.concatenate([np.flatnonzero(edge == -1), cut]))
    return np.searchsorted(block.bounds, starts, side="right") - 1, starts, ends


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole 64-bit number."""
    h = h ^ (h >> np.uint64(32))
    h = h * _STEP
    h = h ^ (h >> np.uint64(32))
    h = h * _STEP
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same for equal bytes anywhere."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    lanes = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    sizes = ends - starts
    out = mix(sizes.astype(np.uint64) + np.uint64(1))
    live = np.flatnonzero((sizes > 0) & (sizes <= _LONG))
    at = 0
    while len(live):
        left = sizes[live] - at
        lane = lanes[starts[live] + at] & _KEEP[np.minimum(left, 8)]
        out[live] = mix((out[live] ^ lane) * _MUL)
        at += 8
        live = live[left > 8]
    for i in np.flatnonzero(sizes > _LONG):
        digest = hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def word_hashes(block: Block) -> np.ndarray:
    return span_hashes(block.data, block.starts, block.ends)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each n consecutive words, by doubling; one per start, across texts as well."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    out, done, power, span = None, 0, words, 1
    while True:
        if n & span:
            tail = power[done : done + len(words) - n + 1]
            out = tail if out is None else mix(out * _MUL + tail)
            done += span
        if done == n:
            return out
        power = mix(power[: len(power) - span] * _STEP + power[span:])
        span *= 2


def whole_ngrams(block: Block, n: int) -> np.ndarray:
    """Which of the n-grams of `ngram_hashes` lie within one text."""
    total = len(block.starts)
    if total < n:
        return np.zeros(0, dtype=bool)
    text = block.text_of_word()
    return text[: total - n + 1] == text[n - 1 :]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values[bounds[i]:bounds[i + 1]] for each i; empty ranges give 0."""
    total = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[bounds[1:]] - total[bounds[:-1]]
