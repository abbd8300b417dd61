"""Words and shingles of whole texts as arrays of 64-bit hashes.

A word is a run of bytes other than the six ASCII white-space characters; A-Z
count as a-z. All texts of an Arrow column are hashed together with array
operations, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
SLICE_BYTES = 1 << 21
SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False
# ASCII letters and digits, and all bytes of other characters.
LETTERS = np.arange(256) >= 0x80
LETTERS[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, base: int, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all bits depend on all bits; a bijection."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column and each text's start, with the end last. A null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_bounds(
    data: np.ndarray, starts: np.ndarray, word_bytes: np.ndarray = WORD_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of word bytes begins and ends; a word ends where its text ends."""
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = starts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span (in order, none overlapping), equal for equal bytes wherever they stand."""
    hashes = np.empty(len(begins), np.uint64)
    first = 0
    while first < len(begins):
        last = max(first + 1, int(np.searchsorted(ends, begins[first] + BLOCK_BYTES, "right")))
        low, high = int(begins[first]), int(ends[last - 1])
        powers = _power_table("up", _BASE, high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((_LOWER[data[low:high]] + np.uint64(1)) * powers[: high - low], out=sums[1:])
        at = begins[first:last] - low
        back = _power_table("down", _BASE_INVERSE, high - low + 1)
        hashes[first:last] = (sums[ends[first:last] - low] - sums[at]) * back[at]
        first = last
    return mix(hashes)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column's texts, in order, and the index of each text's first word, with the end last."""
    data, starts = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    begins, ends = word_bounds(data, starts)
    return hash_spans(data, begins, ends), np.searchsorted(begins, starts)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with each text's first index and the end last.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    counts = np.diff(firsts)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(made)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    begin = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - firsts[:-1], made)
    short = np.repeat(np.where(counts < size, counts, size), made)
    total = np.zeros(len(begin), np.uint64)
    for place in range(size):
        factor = np.uint64((_BASE * (2 * place + 3) ** 5 | 1) & (2**64 - 1))
        part = padded[begin + place] * factor
        if place:
            part[short <= place] = 0
        total += part
    return mix(total + short.astype(np.uint64)), bounds


def slices_by_bytes(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches into runs of rows with about ``most`` bytes of text, so that work arrays stay small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        first = 0
        while first < len(sizes):
            taken = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, taken + most, "right")))
            yield batch.slice(first, last - first)
            first = last
