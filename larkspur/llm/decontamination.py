"""Find benchmark passages in documents by winnowed fingerprints.

A benchmark item is cut into windows of `WINDOW` consecutive words; an item
of fewer words is one window. A document word is hit when it lies in any
occurrence of any item's window.

Fingerprints narrow the search: of every `WINDOW - GRAM + 1` neighbouring
word runs of length `GRAM`, the one with the smallest hash is a fingerprint,
on both sides. Two texts that share a window share its runs, so they share a
fingerprint in it: no shared window is missed. Around each fingerprint that
documents and items have in common, the hit is extended to the whole windows
that contain it. Items shorter than a window have no such guarantee and are
looked up whole.

Items are taken in blocks of bounded size, each of which every task holds in
full; documents are never shuffled and a block's memory doesn't depend on
how many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources.store import stored
from larkspur.llm.words import ALPHANUMERIC, hashed_words, sequence_hashes
from larkspur.plans.tables import read_table

WINDOW, GRAM = 10, 5
#: Most bytes of item texts in a block.
BLOCK_BYTES = 16_000_000


def fingerprint_positions(grams: np.ndarray, span: int) -> np.ndarray:
    """Positions that hold the smallest hash of any `span` neighbours; all of them on ties."""
    if len(grams) < span:
        return np.empty(0, dtype=np.int64)
    count = len(grams) - span + 1
    least = grams[:count].copy()
    for i in range(1, span):
        np.minimum(least, grams[i : i + count], out=least)
    chosen = np.zeros(len(grams), dtype=bool)
    for i in range(span):
        chosen[i : i + count] |= grams[i : i + count] == least
    return np.flatnonzero(chosen)


class ItemBlock:
    """The windows and fingerprints of some benchmark items, as sorted arrays."""

    def __init__(self, ids: list[str], texts: list[str | None]):
        fingerprints, windows, owners = [], {}, {}
        for chunk in hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC):
            for i in range(len(chunk.first) - 1):
                words = chunk.hashes[chunk.first[i] : chunk.first[i + 1]]
                if not len(words):
                    continue
                n = min(WINDOW, len(words))
                found = np.unique(sequence_hashes(words, n))
                windows.setdefault(n, []).append(found)
                owners.setdefault(n, []).append(np.full(len(found), chunk.row + i))
                if n == WINDOW:
                    grams = sequence_hashes(words, GRAM)
                    fingerprints.append(grams[fingerprint_positions(grams, WINDOW - GRAM + 1)])
        self.ids = np.array(ids, dtype=object)
        self.fingerprints = np.unique(np.concatenate(fingerprints)) if fingerprints else np.empty(0, np.uint64)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n, parts in windows.items():
            hashes, rows = np.concatenate(parts), np.concatenate(owners[n])
            order = np.argsort(hashes, kind="stable")
            self.windows[n] = hashes[order], rows[order]

    def _occurring(self, hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """Those of the positions `at` where a window of `n` words occurs."""
        known = self.windows[n][0]
        place = np.searchsorted(known, hashes[at])
        place[place == len(known)] = 0
        return at[known[place] == hashes[at]]

    def _items(self, hashes: np.ndarray, n: int) -> np.ndarray:
        known, rows = self.windows[n]
        hashes = np.unique(hashes)
        low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, side="right")
        return np.unique(np.concatenate([rows[a:b] for a, b in zip(low, high)]))

    def matches(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict[int, list[np.ndarray]]]:
        """Which words of a chunk of texts are hit, and the items by text."""
        hit, items = np.zeros(len(words) + 1, dtype=np.int64), {}
        for n in self.windows:
            hashes = sequence_hashes(words, n)
            if n == WINDOW:
                grams = sequence_hashes(words, GRAM)
                at = fingerprint_positions(grams, WINDOW - GRAM + 1)
                place = np.searchsorted(self.fingerprints, grams[at])
                place[place == len(self.fingerprints)] = 0
                at = at[self.fingerprints[place] == grams[at]]
                starts = np.unique((at[:, None] - np.arange(WINDOW - GRAM + 1)).ravel())
                starts = starts[(starts >= 0) & (starts < len(hashes))]
            else:
                starts = np.arange(len(hashes))
            if not len(starts):
                continue
            starts = self._occurring(hashes, starts, n)
            text = np.searchsorted(first, starts, side="right") - 1
            inside = starts + n <= first[text + 1]
            starts, text = starts[inside], text[inside]
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + n, -1)
            for t, own in zip(*_runs(text)):
                items.setdefault(int(t), []).append(self._items(hashes[starts[own]], n))
        return np.cumsum(hit[:-1]) > 0, items


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    values, begin = np.unique(sorted_values, return_index=True)
    return values, [slice(a, b) for a, b in zip(begin, np.append(begin[1:], len(sorted_values)))]


def _blocks(items: DataFrame) -> Iterator[ItemBlock]:
    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len((row[1] or "").encode())
        if size >= BLOCK_BYTES:
            yield ItemBlock(ids, texts)
            ids, texts, size = [], [], 0
    yield ItemBlock(ids, texts)


def _spans(hit: np.ndarray) -> np.ndarray:
    """Begin and end of each run of True, as rows."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return edges.reshape(-1, 2).astype(np.int32)


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` with three more columns: where benchmark items occur in each text.

    `hit_words` int: the number of words in the text. `hit_spans`
    array<array<int>>: begin and end (in words) of each run of hit words.
    `hit_items` array<string>: ids of the items with an occurring window, each once,
    sorted as text; an item without an id adds hits, but no entry.

    Every row of `docs` stays, repeated ones too. A null or empty text has no
    words and no hits. Columns of `docs` with these names are replaced.
    """
    added = ("hit_words", "hit_spans", "hit_items")
    out = docs.drop(*added).withColumns({
        "hit_words": F.lit(0),
        "hit_spans": F.array().cast("array<array<int>>"),
        "hit_items": F.array().cast("array<string>"),
    })
    context = docs.sparkSession.sparkContext
    for k, block in enumerate(_blocks(items)):
        out = stored(out, "decontamination") if k else out
        out = out.mapInArrow(_marker(context.broadcast(block)), out.schema)
    return out


def _marker(block):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            known_spans = batch.column("hit_spans").to_pylist()
            known_items = batch.column("hit_items").to_pylist()
            for chunk in hashed_words(batch.column("text"), ALPHANUMERIC):
                hit, found = block.value.matches(chunk.hashes, chunk.first)
                for i in range(len(chunk.first) - 1):
                    a, b = int(chunk.first[i]), int(chunk.first[i + 1])
                    own, ids = hit[a:b], known_items[chunk.row + i]
                    if i in found:
                        own = own.copy()
                        for begin, end in known_spans[chunk.row + i]:
                            own[begin:end] = True
                        rows = np.unique(np.concatenate(found[i]))
                        ids = sorted({*ids, *(x for x in block.value.ids[rows] if x is not None)})
                        spans.append(_spans(own).tolist())
                    else:
                        spans.append(known_spans[chunk.row + i])
                    counts.append(b - a)
                    items.append(ids)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["hit_words"] = pa.array(counts, pa.int32())
            columns["hit_spans"] = pa.array(spans, batch.schema.field("hit_spans").type)
            columns["hit_items"] = pa.array(items, batch.schema.field("hit_items").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return mark


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, columns unchanged."""
    return benchmark_hits(docs, items).where(F.size("hit_spans") == 0).select(*docs.columns)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    hits = benchmark_hits(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark"),
    )
    covered = F.aggregate("hit_spans", F.lit(0), lambda total, span: total + span[1] - span[0])
    return hits.select(
        "doc_id",
        F.col("hit_words").cast("long").alias("n_words"),
        covered.cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (covered > 0).alias("contaminated"),
    )
