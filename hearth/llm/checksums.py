"""CRC-32 of every run of neighbouring words, from running checksums of the text.

Each text's words, one space before each, are read once, and the checksum up to every
word is stored. The checksum of a run then follows from two of these: the one at its
end and the one before its start, the latter shifted by the run's length. CRC-32 is
linear over GF(2), so shifting is a matter of looking up and XORing table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa

from hearth.llm.terms import term_pieces, whole_texts

_WORDS = 1 << 17
_NEAR = 64
_ONES = np.uint32(0xFFFFFFFF)


def _zero_byte_table() -> np.ndarray:
    """What each low byte of a checksum becomes when a zero byte follows."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_STEP = _zero_byte_table()


def _mapped(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by what it makes of each byte of a value."""
    out = table[0, values & 255]
    for i in (1, 2, 3):
        out = out ^ table[i, (values >> np.uint32(8 * i)) & 255]
    return out


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Maps for 0 to 63 bytes, and for 64 bytes and its doubles."""
    near = [np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]]
    for _ in range(_NEAR):
        near.append(_STEP[near[-1] & 255] ^ (near[-1] >> np.uint32(8)))
    far = [near.pop()]
    for _ in range(24):
        far.append(_mapped(far[-1], far[-1]))
    return np.stack(near), far


_NEAR_SHIFTS, _FAR_SHIFTS = _shift_tables()


def shifted(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each checksum's share in that of a text with ``lengths`` more bytes."""
    near = lengths % _NEAR
    out = _NEAR_SHIFTS[near, 0, checksums & 255]
    for i in (1, 2, 3):
        out ^= _NEAR_SHIFTS[near, i, (checksums >> np.uint32(8 * i)) & 255]
    far = lengths // _NEAR
    for table in _FAR_SHIFTS:
        if not far.any():
            break
        odd = far % 2 == 1
        out[odd] = _mapped(table, out[odd])
        far = far // 2
    return out


def run_checksums(texts: pa.Array, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(n, texts, checksums) for all runs of n words joined by one space, n up to ``longest``.

    ``texts`` holds each run's place in the column. Long columns come in several parts.
    """
    # The last words of one part begin runs that end in the next.
    crc, at = 0, 0
    kept = [np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int64)]
    for words, owners in _word_lists(texts):
        crcs = [crc]
        for word in words:
            crc = crc32(b" " + word, crc)
            crcs.append(crc)
        crcs = np.array(crcs, np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = at + np.cumsum(lengths + 1)
        at = ends[-1]
        before = crcs[:-1] ^ _ONES
        before = _STEP[(before ^ np.uint32(32)) & 255] ^ (before >> np.uint32(8)) ^ _ONES
        starts = [np.concatenate(x) for x in zip(kept, (owners, before, ends - lengths))]
        earlier = kept[0].size
        for n in range(1, longest + 1):
            # Runs of n words whose last word is new.
            first = max(0, earlier - n + 1)
            last = first + n - 1 - earlier
            owner, start_crc, start = (x[first : x.size - n + 1] for x in starts)
            inside = owner == owners[last:]
            crc_to_end, end = crcs[1:][last:][inside], ends[last:][inside]
            yield n, owner[inside], crc_to_end ^ shifted(start_crc[inside], end - start[inside])
        kept = [x[max(0, x.size - longest + 1) :] for x in starts]


def _word_lists(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words of neighbouring texts, and the place of each word's text in the column."""
    words: list[bytes] = []
    owners: list[np.ndarray] = []
    for i, text in enumerate(whole_texts(texts)):
        for piece in term_pieces(text):
            words += piece
            owners.append(np.full(len(piece), i))
            if len(words) >= _WORDS:
                yield words, np.concatenate(owners)
                words, owners = [], []
    if words:
        yield words, np.concatenate(owners)
