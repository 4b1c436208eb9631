"""Splitting whole batches of texts into words at once."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

SPACE, BREAK = ord(" "), ord("\n")
#: ASCII bytes that are neither letters nor digits.
SYMBOLS = bytes(b for b in range(128) if not chr(b).isalnum())


def byte_table(spaces: bytes, breaks: bytes) -> bytes:
    """Table for ``bytes.translate``: A-Z to a-z, ``spaces`` to a space and ``breaks`` to a line break."""
    table = bytearray(range(256))
    for upper, lower in zip(string.ascii_uppercase, string.ascii_lowercase):
        table[ord(upper)] = ord(lower)
    for b in spaces:
        table[b] = SPACE
    for b in breaks:
        table[b] = BREAK
    return bytes(table)


def split_words(texts: Sequence[bytes | None], table: bytes) -> tuple[pa.BinaryArray, np.ndarray]:
    """All words of ``texts`` and the piece each one stands in, after translation by ``table``.

    Line breaks end a piece, and so does the end of a text; a null text is an empty one. Pieces
    are numbered from 0 over all texts: without breaks in the table, a piece is a text.
    """
    data = np.frombuffer(b"\n".join([(t or b"").translate(table) for t in texts]), np.uint8)
    breaks = data == BREAK
    inside = ~breaks & (data != SPACE)
    edges = np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.searchsorted(np.flatnonzero(breaks), starts)
