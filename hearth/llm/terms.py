"""Terms of whole texts: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from hearth.llm.words import text_slices

PIECE_BYTES = 1 << 20
#: Every byte as a term holds it; what parts terms becomes a space.
_FOLDED = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32
    for byte in range(256)
)


def term_pieces(text: bytes, most: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """A text's terms in order, in lists that cover about ``most`` bytes each."""
    at = 0
    while at < len(text):
        piece = text[at : at + most].translate(_FOLDED)
        # A term that runs on belongs to this piece as a whole.
        while not piece.endswith(b" ") and at + len(piece) < len(text):
            rest = text[at + len(piece) : at + len(piece) + most].translate(_FOLDED)
            end = rest.find(b" ")
            piece += rest if end < 0 else rest[: end + 1]
        yield piece.split()
        at += len(piece)


def whole_texts(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, a few megabytes in memory at once; null is empty."""
    for left, right in text_slices(texts):
        for text in texts.slice(left, right - left).cast(pa.binary()).to_pylist():
            yield text or b""
