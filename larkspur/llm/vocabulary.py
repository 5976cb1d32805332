"""Words of text columns with Arrow's own functions, each distinct word kept once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8_000_000


@dataclass
class WordChunk:
    """Words of consecutive texts: word `i` is `distinct[codes[i]]` and belongs to text `owner[i]`.

    `row` is the position of the chunk's first text in the column, `texts` how many there are.
    """

    row: int
    texts: int
    distinct: pa.Array
    codes: np.ndarray
    owner: np.ndarray


def text_slices(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive texts of about `most` bytes together, one at least, and the position of the first."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(texts):
        done = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield row, texts.slice(row, end - row)
        row = end


def word_chunks(texts: pa.Array, separators: str) -> Iterator[WordChunk]:
    """Words between runs of `separators`, a regular expression, in the order of the texts.

    A null text has no words.
    """
    for row, part in text_slices(texts.fill_null("")):
        lists = pc.split_pattern_regex(part, pattern=separators)
        words = lists.flatten().dictionary_encode()
        codes, owner = words.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
        empty = pc.index(words.dictionary, "").as_py()  # beside separators at either end of a text
        if empty >= 0:
            owner, codes = owner[codes != empty], codes[codes != empty]
        yield WordChunk(row, len(part), words.dictionary, codes, owner)
