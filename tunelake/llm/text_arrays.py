"""Words, lines and hashes of a whole Arrow column of texts as numpy arrays.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than space
and the ASCII controls 9 to 13; since those bytes never occur inside a
multi-byte character, this equals ``[^\\x20\\x09-\\x0D]+`` on characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240701).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` text bytes, one row at least.

    After the last one, the memory that their user has freed goes back to the system.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in one array, and each text's start in it (with the end of the last); NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (with the total)."""
    return runs(IN_WORD[data], offsets)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of set flags that stays in one text, and the index of each text's first run (with the total)."""
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < len(inside)]
    last = offsets[1:][offsets[1:] > 0] - 1
    begins[first], stops[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_STRETCH = 1 << 16  # a power of two, so that places split by shifting
_UP, _DOWN = _powers(_BASE, _STRETCH), _powers(_BASE_INVERSE, _STRETCH)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; equal bytes have equal hashes wherever they stand.

    Starts and ends must each be in ascending order. The bytes are summed up stretch
    by stretch, so that memory depends on the number of spans, not on their length.
    """
    n_stretches = len(data) // _STRETCH + 1
    ups = _powers(pow(_BASE, _STRETCH, 1 << 64), n_stretches)
    downs = _powers(pow(_BASE_INVERSE, _STRETCH, 1 << 64), n_stretches)
    hashes, before = np.zeros(len(starts), np.uint64), np.zeros(1, np.uint64)
    for k in range(n_stretches):
        begin = k * _STRETCH
        part = data[begin : begin + _STRETCH]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * _UP[: len(part)], out=sums[1:])
        opened = slice(*np.searchsorted(starts, (begin, begin + _STRETCH)))
        closed = slice(*np.searchsorted(ends, (begin, begin + _STRETCH), side="right"))
        hashes[opened] -= sums[starts[opened] - begin] * ups[k] + before
        hashes[closed] += sums[ends[closed] - begin] * ups[k] + before
        before = sums[-1:] * ups[k] + before
    back = _DOWN[starts & (_STRETCH - 1)] * downs[starts >> _STRETCH.bit_length() - 1]
    return mix(hashes * back + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that stay in one text, and the index of each run's first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + n]
    whole = np.ones(n + width, dtype=bool)
    for k in range(1, width):
        at = firsts[1:] - k
        whole[at[at >= 0]] = False
    whole = whole[:n]
    return mix(total[whole]), np.flatnonzero(whole)


def stable_order(keys: np.ndarray) -> np.ndarray:
    """What a stable ``argsort`` of non-negative integers gives, by sorting half keys that carry their places.

    Plain sorts run several times faster than sorts of places.
    """
    keys, places = keys.astype(np.uint64, copy=False), np.arange(len(keys), dtype=np.uint64)
    bits = np.uint64(len(keys).bit_length())
    mask, half = (np.uint64(1) << bits) - np.uint64(1), np.uint64(32)
    order = (np.sort((keys & np.uint64(2**32 - 1)) << bits | places) & mask).astype(np.int64)
    high = keys[order] >> half
    return order[(np.sort(high << bits | places) & mask).astype(np.int64)] if high.any() else order


def owners(firsts: np.ndarray) -> np.ndarray:
    """The text index of every item, from the index of each text's first item."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flags are set between neighbouring offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can.

    Python workers live on after a task; what they keep is missing in the tasks of other stages.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
