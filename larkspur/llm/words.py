"""Vectorised word splitting and hashing of whole text columns.

Texts stay in their Arrow buffers: bytes are classified, cut into words and
hashed with array operations, so a task never builds a Python object per
word. Every separator set used here consists of ASCII characters, which in
UTF-8 never occur inside another character; cutting bytes therefore cuts
exactly where cutting characters would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x5851F42D4C957F2B)  # odd, 3 modulo 8: powers stay far apart


def _byte_set(separators: list[tuple[int, int]]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    for first, last in separators:
        inside[first : last + 1] = False
    return inside


#: Words are runs of anything but white space.
SPACED = _byte_set([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = _byte_set([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX1
    h = (h ^ (h >> np.uint64(27))) * _MIX2
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A 64-bit value for each byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = _byte_values()


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWERS = _powers(4096)


@dataclass
class Words:
    """Word hashes of consecutive texts.

    Text `i` of the chunk owns words `first[i]` to `first[i + 1]`. `row` is the
    position of the chunk's first text in the column.
    """

    row: int
    hashes: np.ndarray
    first: np.ndarray


def _hash_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS
    member = inside[data]
    starts = member.copy()
    starts[1:] &= ~member[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts[edges] = member[edges]
    begin = np.flatnonzero(starts)
    if not len(begin):
        return np.empty(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    kept = data[member]
    counts = np.cumsum(member, dtype=np.int64)
    head = counts[begin] - 1
    sizes = np.diff(np.append(head, len(kept)))
    if sizes.max() > len(_POWERS):
        _POWERS = _powers(int(sizes.max()) * 2)
    offset = np.arange(len(kept)) - np.repeat(head, sizes)
    sums = np.add.reduceat(_VALUES[kept] * _POWERS[offset], head)
    return mix(sums + sizes.astype(np.uint64)), np.searchsorted(begin, bounds)


def hashed_words(texts: pa.Array, inside: np.ndarray) -> Iterator[Words]:
    """Lower-cased (A-Z only) words of a text column as 64-bit hashes, in chunks.

    A null or an empty text has no words. A chunk holds whole texts: as many
    as fit into CHUNK_BYTES, and one at least.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        bounds = offsets[row : end + 1] - offsets[row]
        hashes, first = _hash_words(data[offsets[row] : offsets[end]], bounds, inside)
        yield Words(row, hashes, first)
        row = end


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of n consecutive word hashes, by its first word."""
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    count = len(words) - n + 1
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out = out * _STEP + words[i : i + count]
    return mix(out + np.uint64(n))
