"""Word and shingle hashes of whole Arrow text columns, without a Python loop per word.

Words are runs of bytes outside ASCII white space, A-Z lower-cased. A word's
hash is a polynomial over its bytes modulo 2**64, read off running sums of a
block of texts; a shingle's hash combines those of its words. Texts are taken
in blocks of a few hundred kilobytes, so memory doesn't depend on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_P = 0x9E3779B97F4A7C15 | 1
_P_INV = pow(_P, -1, 1 << 64)
_Q = np.uint64(0xC2B2AE3D27D4EB4F)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % (1 << 64), dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK_BYTES * 2, 1 << (n + 1).bit_length())
    if size not in _tables:
        _tables.clear()
        _tables[size] = (_powers(_P, size), _powers(_P_INV, size))
    return _tables[size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def blocks(offsets: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``block_bytes`` bytes, one row at least."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, min(end, n)
        row = min(end, n)


def word_bounds(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = NOT_SPACE):
    """Starts and ends of words in ``data``, and the index of the first word of each row.

    ``bounds`` are the rows' offsets in ``data``; a word never spans two rows.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    first = np.flatnonzero(starts)
    last = np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(first, bounds)


def word_hashes(lowered: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    power, inverse = _power_tables(len(lowered))
    running = np.zeros(len(lowered) + 1, dtype=np.uint64)
    np.cumsum((lowered.astype(np.uint64) + np.uint64(1)) * power[:len(lowered)], out=running[1:])
    return mix((running[last] - running[first]) * inverse[first])


def shingles(words: np.ndarray, rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, sorted.

    A row with fewer than ``width`` words has its whole sequence as its one
    shingle; a row without words has none. ``rows`` holds the index of each
    row's first word, and the number of words last.
    """
    n = len(words)
    joined = np.zeros(max(n - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        joined = joined * _Q + words[k:k + len(joined)]
    joined = mix(joined)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= width:
            own = np.sort(joined[a:b - width + 1])
            fresh = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            yield own[fresh]
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                with np.errstate(over="ignore"):
                    whole = whole * _Q + w
            yield mix(np.array([whole], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of every text of a column, in order."""
    data, offsets = text_bytes(column)
    for a, b in blocks(offsets):
        part = LOWER[data[offsets[a]:offsets[b]]]
        first, last, rows = word_bounds(part, offsets[a:b + 1] - offsets[a])
        yield from shingles(word_hashes(part, first, last), rows, width)
