"""Vectorised word and shingle hashes over Arrow text columns.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z count as a-z.
Everything works on the UTF-8 buffer of a whole batch with numpy, so a word costs
nanoseconds instead of a Python object. Two different words share a 64-bit hash
with a chance of about 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
SLICE_BYTES = 4 << 20
_PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x94D049BB133111EB)

_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    global _powers
    if _powers is None:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(_PIECE_BYTES + 1, base, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        _powers = tables[0], tables[1]
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order looks random."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * _STEP
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text each; a longer text stands alone."""
    offsets = text_offsets(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield at, end
        at = end


def text_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    buffer = texts.buffers()[1]
    if buffer is None or not len(texts):
        return np.zeros(len(texts) + 1, np.int64)
    found = np.frombuffer(buffer, kind, count=texts.offset + len(texts) + 1)
    return found[texts.offset :].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and where each text starts; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if texts.type in (pa.string(), pa.large_string()) else b"")
    offsets = text_offsets(texts)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; no word crosses texts."""
    if not data.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = (data != 32) & ((data - np.uint8(9)) > 4)
    edge = np.zeros(data.size + 1, bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside
    last[:-1] &= ~last[1:] | edge[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    hashes = np.empty(starts.size, np.uint64)
    powers, inverses = _power_tables()
    at = 0
    while at < starts.size:
        base = starts[at]
        end = int(np.searchsorted(ends, base + _PIECE_BYTES, "right"))
        if end <= at:
            hashes[at] = xxhash.xxh64_intdigest(data[base : ends[at]].tobytes())
            at += 1
            continue
        piece = data[base : ends[end - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(piece.size + 1, np.uint64)
        np.cumsum(piece * powers[: piece.size], out=sums[1:])
        left, right = starts[at:end] - base, ends[at:end] - base
        hashes[at:end] = mixed((sums[right] - sums[left]) * inverses[left])
        at = end
    return hashes


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and where each text's words start."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends = word_bounds(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of every run of ``size`` words; a shorter text is one run."""
    if not words.size:
        return words
    size = min(size, words.size)
    total = np.full(words.size - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i : words.size - size + 1 + i]
    return mixed(total)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order; none for an empty text."""
    words, bounds = word_hashes(texts)
    for left, right in zip(bounds[:-1], bounds[1:]):
        yield np.unique(shingle_hashes(words[left:right], size))
