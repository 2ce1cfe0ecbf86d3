"""Words and word shingles of whole texts, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. All functions take many texts at once: one byte array
and the offsets at which each text begins. A null text counts as an empty one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
# Texts are hashed in shorter runs, which bounds the tables of powers that a worker keeps.
_HASHED_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20240917)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = []


def pieces(batch: pa.RecordBatch, column: str = "text", max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``max_bytes`` together, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each, with the end of the last."""
    column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if _powers and len(_powers[0]) >= size:
        return _powers
    tables = [
        np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(size, np.uint64(b), np.uint64))))
        for b in (_BASE, pow(_BASE, -1, 2**64))
    ]
    if size <= _HASHED_BYTES:  # those for one very long word are not kept
        _powers[:] = tables
    return tables


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose bits all depend on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes stand between words."""
    return _SPACE[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it."""
    inside = ~is_space(data)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
    value = _LOWER_VALUE if lower else _BYTE_VALUE
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        lo = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, lo + _HASHED_BYTES, side="right")))
        hi = ends[to - 1]
        power, inverse = _tables(max(_HASHED_BYTES, int(hi - lo)))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(value[data[lo:hi]] * power[: hi - lo], out=sums[1:])
        s = starts[at:to] - lo
        out[at:to] = (sums[ends[at:to] - lo] - sums[s]) * inverse[s]
        at = to
    return mix(out)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``width`` words, and for each text the number of runs before it.

    A text of fewer words has its whole sequence as its one shingle; one without
    words has none.
    """
    n = np.diff(first)
    count = np.where(n >= width, n - width + 1, (n > 0).astype(n.dtype))
    before = np.concatenate(([0], np.cumsum(count)))
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for j in range(width):
        runs += words[j : j + len(runs)] * _PLACE[j]
    long = n >= width
    keep = np.zeros(len(runs) + 1, np.int64)
    np.add.at(keep, first[:-1][long], 1)
    np.add.at(keep, (first[1:] - width + 1)[long], -1)
    runs = runs[np.cumsum(keep[:-1]) > 0]
    out = np.empty(before[-1], np.uint64)
    whole = np.repeat(long, count)
    out[whole] = runs
    for i in np.flatnonzero((n > 0) & ~long):
        own = words[first[i] : first[i + 1]]
        out[before[i]] = np.sum(np.append(own * _PLACE[: len(own)], _PLACE[width + len(own)]))
    return mix(out), before


def text_shingles(column: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a column of texts, and for each text the number of shingles before it."""
    data, offsets = utf8(column)
    starts, ends, first = word_spans(data, offsets)
    return shingle_hashes(word_hashes(data, starts, ends), first, width)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
