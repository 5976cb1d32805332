"""Audit how the sources of each language differ in their words.

A term's share in a group of documents is its smoothed frequency there, in billionths.
Two sources of a language are as far apart as their shares differ over all its terms, and
a source is marked by the terms that it uses more than its language does.

Those are found by dominance: a term that others beat in all of higher count in the source,
lower count in the language and earlier spelling ranks behind them whatever the sums
of words are. So each partition of the terms keeps only those that fewer than MOST_TERMS
others beat (its skyband), and only what the partitions keep is ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.vocabulary import word_chunks
from larkspur.plans.tables import read_table
from larkspur.sources.store import stored

#: Terms are runs of ASCII letters and all non-ASCII characters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 30
#: Added to every count.
SMOOTHING = 5
#: Terms reported for each source.
MOST_TERMS = 50
#: Terms that are compared with those kept so far at a time.
BLOCK = 1024

GROUP = ["lang", "source"]
PART_SCHEMA = "lang string, source string, part string, item string, value long"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, for each chunk of texts."""
    for batch in batches:
        groups = pa.StructArray.from_arrays([batch.column(c) for c in GROUP], GROUP)
        names = pa.Table.from_batches([batch.select(GROUP)]).group_by(GROUP, use_threads=False).aggregate([])
        place = {tuple(row.values()): i for i, row in enumerate(names.to_pylist())}
        group = np.array([place[tuple(row.values())] for row in groups.to_pylist()], dtype=np.int64)
        for chunk in word_chunks(pc.ascii_lower(batch.column("text")), SEPARATORS):
            width = len(chunk.distinct) + 1
            in_text, n = np.unique(chunk.owner.astype(np.int64) * width + chunk.codes, return_counts=True)
            cell = group[chunk.row + in_text // width] * width + in_text % width
            order = np.argsort(cell, kind="stable")
            cells, first = np.unique(cell[order], return_index=True)
            if not len(cells):
                continue
            yield pa.RecordBatch.from_arrays(
                [
                    *(names[c].combine_chunks().take(pa.array(cells // width)) for c in GROUP),
                    chunk.distinct.take(pa.array(cells % width)),
                    pa.array(np.add.reduceat(n[order], first)), pa.array(np.diff(np.append(first, len(cell)))),
                ],
                [*GROUP, "term", "n", "documents"],
            )


def kept_terms(docs: DataFrame) -> DataFrame:
    """Terms in at least LEAST_DOCUMENTS documents of a language, with their counts by source.

    Returns lang, term, n (occurrences in the language) and sources, an array of (source, n).
    """
    counted = docs.mapInArrow(_term_counts, "lang string, source string, term string, n long, documents long")
    # Partitioned by the coarser key once, both groupings do without another shuffle.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )
    return by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources")
    ).where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents")


def share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / total), exact for counts up to a total of 9 * 10^15."""
    out, rest = counts // total, counts % total
    for _ in range(3):  # long division, three decimal digits at a time
        out, rest = out * 1000 + rest * 1000 // total, rest * 1000 % total
    return out + 1


def skyband(group: np.ndarray, whole: np.ndarray, spelling: np.ndarray, most: int) -> np.ndarray:
    """Positions of the terms that fewer than `most` others dominate.

    One term dominates another if its count in the group is as high or higher, that in
    the whole as low or lower, and its spelling earlier.
    """
    order = np.lexsort((spelling, whole, -group))  # what dominates a term comes before it
    band = np.empty(0, dtype=np.int64)
    for start in range(0, len(order), BLOCK):
        block = order[start : start + BLOCK]
        others = np.append(band, block)
        beaten = (
            (group[others] >= group[block, None]) & (whole[others] <= whole[block, None])
            & (spelling[others] < spelling[block, None])
        )
        band = np.append(band, block[beaten.sum(axis=1) < most])
    return band


class Totals:
    """Sources of each language, the words of each source in kept terms, and the number of those."""

    def __init__(self, rows: list[tuple[str, str, int]], terms: dict[str, int]):
        self.sources: dict[str, dict[str, int]] = {}
        words: dict[str, list[int]] = {}
        for lang, source, n in rows:
            own = self.sources.setdefault(lang, {})
            own[source] = len(own)
            words.setdefault(lang, []).append(n)
        #: Smoothed words of each source, and last those of the language.
        self.words = {
            lang: np.array([*own, sum(own)], dtype=np.int64) + SMOOTHING * terms.get(lang, 0) for lang, own in words.items()
        }


def _by_language(batches: Iterator[pa.RecordBatch], totals: Totals):
    """Terms of one language at a time with a matrix of counts: a row for each term, a column for each source."""
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        for i, name in enumerate(lang.dictionary.to_pylist()):
            own = batch.filter(pc.equal(lang.indices, i))
            for start in range(0, len(own), BLOCK):
                part = own.slice(start, BLOCK)
                lists = part.column("sources")
                column = totals.sources[name]
                counts = np.zeros((len(part), len(column)), dtype=np.int64)
                at = [column[s] for s in lists.flatten().field("source").to_pylist()]
                counts[pc.list_parent_indices(lists).to_numpy(), at] = lists.flatten().field("n").to_numpy()
                yield name, part.column("term"), part.column("n").to_numpy(), counts


def _rows(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([x] * len(items), pa.string()) for x in (lang, source, part)]
    return pa.RecordBatch.from_arrays([*same, items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])


def _distances(totals):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = totals.value, {}
        for lang, _, _, counts in _by_language(batches, own):
            shares = share(counts + SMOOTHING, own.words[lang][:-1])
            found = sums.setdefault(lang, np.zeros((counts.shape[1],) * 2, dtype=np.int64))
            for i in range(len(found)):
                found[i] += np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
        for lang, found in sums.items():
            names = list(own.sources[lang])
            for i, source in enumerate(names):
                yield _rows(lang, source, "pair", pa.array(names, pa.string()), found[i])

    return measure


def _marks(totals):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = totals.value, {}
        for lang, terms, whole, counts in _by_language(batches, own):
            for source, column in own.sources[lang].items():
                present = np.flatnonzero(counts[:, column])
                new = terms.take(pa.array(present)), counts[present, column], whole[present]
                old = held.get((lang, source), (terms.slice(0, 0), new[1][:0], new[2][:0]))
                names = pa.concat_arrays([old[0], new[0]])
                group, all_sources = np.append(old[1], new[1]), np.append(old[2], new[2])
                spelling = np.empty(len(names), dtype=np.int64)
                spelling[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
                band = skyband(group, all_sources, spelling, MOST_TERMS)
                held[lang, source] = names.take(pa.array(band)), group[band], all_sources[band]
        for (lang, source), (names, group, whole) in held.items():
            words = own.words[lang]
            more = share(group + SMOOTHING, words[own.sources[lang][source]]) - share(whole + SMOOTHING, words[-1])
            yield _rows(lang, source, "term", names.filter(pa.array(more > 0)), more[more > 0])

    return find


def source_divergence(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language and the terms that mark each source, ranked.

    `docs` has text, lang and source; nulls read as ''. Returns lang, source, part, item, value and
    rank. Part 'pair' ranks all other sources of the language, furthest first; part 'term' the MOST_TERMS
    terms whose share in the source exceeds that in the language most. Ties go to the item first in
    UTF-8 order. A source without terms still has its distances; so has a language without
    any kept term, all 0. Repeated rows count each time.

    The driver and each task hold one number for each source of each language, and tasks a
    square of those within a language, which is as large as the result's first part.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)))
    terms = stored(kept_terms(docs), "kept-terms")
    sizes = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", F.col("s.source").alias("source")).agg(
        F.sum("s.n").alias("n")
    )
    groups = docs.select(*GROUP).distinct().join(sizes, GROUP, "left").select(*GROUP, F.coalesce("n", F.lit(0)))
    found = Totals([tuple(r) for r in groups.collect()], {r[0]: r[1] for r in terms.groupBy("lang").count().collect()})
    totals = docs.sparkSession.sparkContext.broadcast(found)
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    pairs = (
        terms.mapInArrow(_distances(totals), PART_SCHEMA)
        .unionByName(others.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
        .where("source != item").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    )
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    marks = terms.mapInArrow(_marks(totals), PART_SCHEMA).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= MOST_TERMS)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(marks)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of all sources of the documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
