"""Vectorised access to the bytes and words of text columns inside Arrow tasks.

A word is a run of bytes other than space and the ASCII control blanks (tab to
carriage return); A-Z count as a-z. Texts are read straight from Arrow's
buffers, so no Python object is made for a text or a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole result."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED_CODE = _BYTE_CODE[_LOWER]


class Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, BLOCK_BYTES + 1)
            one = np.ones(1, np.uint64)
            self.up = np.concatenate([one, np.cumprod(np.full(n, self.base, np.uint64))])
            self.down = np.concatenate([one, np.cumprod(np.full(n, self.inverse, np.uint64))])
        return self.up, self.down


_POWERS = Powers(0xD6E8FEB86659FD93)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hashes, from which :func:`span_hashes` cuts any span."""
    up, _ = _POWERS.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return sums


def folded_hashes(data: np.ndarray) -> np.ndarray:
    """Running hashes that take A-Z as a-z."""
    return prefix_hashes(_FOLDED_CODE[data])


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """Running hashes of the bytes as they are."""
    return prefix_hashes(_BYTE_CODE[data])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal spans of codes get equal values, wherever they stand."""
    _, down = _POWERS.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    A row longer than the limit is a block of its own; null is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of a block, and the index of each text's first word."""
    word = ~_IS_BLANK[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | cut[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the index of each text's first word."""
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(folded_hashes(data), starts, ends), bounds


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, sorted distinct shingle hashes)`` for every text.

    A shingle is ``size`` consecutive words; a text with fewer words has its
    whole word sequence as one shingle, and a text without words has none.
    """
    for first, data, offsets in text_blocks(column):
        words, bounds = word_hashes(data, offsets)
        count = max(0, len(words) - size + 1)
        joined = np.zeros(count, np.uint64)
        for k in range(size):
            joined = joined * _BASE + words[k : k + count]
        joined = mix(joined)
        for k in range(len(offsets) - 1):
            a, b = bounds[k], bounds[k + 1]
            if b - a >= size:
                yield first + k, distinct(joined[a : b - size + 1])
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = np.uint64((int(short) * int(_BASE) + int(w)) & 0xFFFFFFFFFFFFFFFF)
                yield first + k, mix(np.array([short]))
            else:
                yield first + k, np.zeros(0, np.uint64)


def text_features(column: pa.Array, cells: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, distinct hashed features)`` for every text.

    Features are the words, the first four, five and six bytes of longer words,
    the last three bytes, and how long and how varied the text is.
    """
    for first, data, offsets in text_blocks(column):
        starts, ends, bounds = word_spans(data, offsets)
        sums, kinds = folded_hashes(data), []
        words = span_hashes(sums, starts, ends)
        for size in (4, 5, 6):
            kinds.append(span_hashes(sums, starts, np.minimum(ends, starts + size)) + np.uint64(size))
        kinds.append(span_hashes(sums, np.maximum(starts, ends - 3), ends) + np.uint64(3))
        cell = np.stack([x % np.uint64(cells) for x in (words, *kinds)]).astype(np.int32)
        for k in range(len(offsets) - 1):
            a, b = bounds[k], bounds[k + 1]
            variety = len(distinct(words[a:b])) * 10 // max(1, b - a)
            shape = mix(np.array([1000 + variety, 2000 + int(b - a).bit_length() * 11 + variety], np.uint64)) % np.uint64(cells)
            yield first + k, distinct(np.concatenate([cell[:, a:b].ravel(), shape.astype(np.int32)]))
