"""Vectorised 64-bit hashes of words and characters over whole columns of text.

Functions here run inside tasks, on one Arrow batch or one text at a time.
Text is walked in slices, so memory stays bounded for texts of any length.
Hashes depend on the content alone: equal words get equal hashes in every
task, on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20
SPACES = b"\x09\x0a\x0b\x0c\x0d\x20"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_U64 = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> _U64(32))) * _U64(0x9FB21C651E98DF25)
    h = (h ^ (h >> _U64(29))) * _U64(0xD6E8FEB86659FD93)
    return h ^ (h >> _U64(32))


def multipliers(n: int, seed: int = 1) -> np.ndarray:
    """``n`` odd 64-bit numbers, the same for the same seed."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _U64(0x9E3779B97F4A7C15) + _U64(seed)) | _U64(1)


# Values of single bytes with A-Z as a-z, and weights of positions within a word.
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_BYTE_VALUES = multipliers(256, seed=11)[_FOLDED]
_PLACES = multipliers(1 << 12, seed=13)
_SHINGLE_WEIGHTS = multipliers(64, seed=17)


def _slices(spaces_or_ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of about ``SLICE_BYTES`` that end only at the given sorted positions or at ``size``."""
    at = 0
    while at < size:
        end = at + SLICE_BYTES
        if end >= size:
            end = size
        else:
            k = np.searchsorted(spaces_or_ends, end)
            end = int(spaces_or_ends[k]) if k < len(spaces_or_ends) else size
        yield at, end
        at = end


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z taken as a-z, in texts lying one after another.

    ``data`` holds the UTF-8 bytes and ``bounds`` where each text begins, then
    the end.  A word is a run of bytes other than blanks, tabs and line or page
    breaks.  Returns the hashes in order and, for each bound, how many words
    begin before it.
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    cuts = inner if len(inner) and np.diff(np.r_[0, inner, len(data)]).max() < SLICE_BYTES else \
        np.union1d(inner, np.flatnonzero(_IS_SPACE[data]))
    hashes, starts_all = [], []
    for lo, hi in _slices(cuts, len(data)):
        part = data[lo:hi]
        inside = ~_IS_SPACE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        own = inner[(inner >= lo) & (inner < hi)] - lo
        begins[own] = inside[own]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        place = np.arange(len(part))
        place[: starts[0]] = 0
        place[starts[0]:] -= np.repeat(starts, np.diff(np.r_[starts, len(part)]))
        values = _BYTE_VALUES[part] * _PLACES[place & (len(_PLACES) - 1)]
        # A word longer than the table of places repeats it; its block number keeps the order.
        if place.max() >= len(_PLACES):
            values *= (place // len(_PLACES)).astype(np.uint64) * _U64(2) + _U64(1)
        values[~inside] = 0
        hashes.append(mix(np.add.reduceat(values, starts)))
        starts_all.append(starts + lo)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_all), bounds)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string column and the bounds of its texts; null texts are empty."""
    import pyarrow as pa

    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]: bounds[-1]], bounds - bounds[0]


def small_batches(batches: Iterator, rows: int = 500) -> Iterator:
    """The same Arrow record batches in slices of at most ``rows`` rows, so that what is made of one stays small."""
    for batch in batches:
        for at in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(at, rows)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; of the whole sequence where it is shorter."""
    n = len(words)
    if n == 0:
        return words
    width = min(size, n)
    total = np.zeros(n - width + 1, np.uint64)
    for j in range(width):
        total += words[j: n - width + 1 + j] * _SHINGLE_WEIGHTS[j]
    return mix(total + _U64(width))


def shingle_sets(column, size: int = 5) -> Iterator[np.ndarray]:
    """For each text of an Arrow string column, the sorted distinct hashes of its word shingles."""
    words, ends = word_hashes(*text_bytes(column))
    for a, b in zip(ends[:-1], ends[1:]):
        yield np.unique(shingle_hashes(words[a:b], size))


def slot_minima(values: np.ndarray, starts: np.ndarray, slots: int, seed: int = 23) -> np.ndarray:
    """MinHash signatures: for each segment of ``values`` and each of ``slots`` hash functions, the least hash.

    ``starts`` holds where the (non-empty) segments begin.  Returns 32-bit
    values, one row for each segment.
    """
    short = (values >> _U64(32)).astype(np.uint32)
    hashed = np.empty_like(short)
    out = np.empty((len(starts), slots), np.uint32)
    for i, m in enumerate(multipliers(slots, seed)):
        np.bitwise_xor(short, np.uint32(int(m) & 0xFFFFFFFF), out=hashed)
        np.multiply(hashed, np.uint32(int(m) >> 32 | 1), out=hashed)
        hashed ^= hashed >> np.uint32(15)
        np.multiply(hashed, np.uint32(0x2C1B3C6D), out=hashed)
        out[:, i] = np.minimum.reduceat(hashed, starts)
    return out
