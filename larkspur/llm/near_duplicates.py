"""Near-duplicate documents by one-permutation MinHash.

Documents are compared as sets of word shingles. One hash per shingle serves
the whole signature: it falls into one of the signature's bins, which keeps its
smallest hash. Empty bins borrow the value of the first filled bin in an order
of their own (optimal densification), so short texts get full signatures.

Bands of bins put similar sets into common buckets. In each bucket only edges
to its smallest member are drawn: as many edges as members, not pairs, and all
members of a bucket stay connected. The edges' components are therefore groups
outside which nothing is similar; inside them the full sets are compared, in
blocks, and only confirmed links count. Equal sets are one node throughout, so
copies are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components
from larkspur.sources.store import stored
from larkspur.llm.words import SPACED, hashed_words, mix, sequence_hashes
from larkspur.plans.tables import read_table

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in hundredths.
SIMILARITY = 75
#: 48 bands of 5 bins miss a pair at the least similarity with probability 0.000002.
BANDS, BAND_BINS = 48, 5
BINS = BANDS * BAND_BINS
#: Sets compared with each other in one task, per side.
BLOCK_SETS = 512


def _lending_order() -> np.ndarray:
    """For each bin, all bins in the order in which it borrows from them."""
    cells = np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS)
    return np.argsort(mix(cells + np.uint64(1)), axis=1)


_LENDERS = _lending_order()


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words than a shingle has one: its whole word sequence. A
    text without words, or null, has none.
    """
    for chunk in hashed_words(texts, SPACED):
        shingles = sequence_hashes(chunk.hashes, SHINGLE_WORDS)
        for a, b in zip(chunk.first[:-1].tolist(), chunk.first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            else:
                yield sequence_hashes(chunk.hashes[a:b], b - a) if b > a else chunk.hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin, by sorted shingle hashes (one at least)."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    filled, at = np.unique(bins, return_index=True)
    values, full = np.zeros(BINS, dtype=np.uint64), np.zeros(BINS, dtype=bool)
    filled = filled.astype(np.int64)
    values[filled], full[filled] = shingles[at], True
    empty = np.flatnonzero(~full)
    if len(empty):
        order = _LENDERS[empty]
        values[empty] = values[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return values


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signatures), BANDS)).copy()
    for i in range(BAND_BINS):
        keys = mix(keys + signatures[:, i::BAND_BINS])
    return keys


def _set_key(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)), keepdims=True) + np.uint64(len(shingles)))[0])


def _signed(values) -> pa.Array:
    return pa.array(np.asarray(values, dtype=np.uint64).view(np.int64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            if len(shingles):
                keys.append(_set_key(shingles))
                signatures.append(signature(shingles))
        sizes = np.array(sizes, dtype=np.int64)
        known = sizes > 0
        bands = _band_keys(np.array(signatures, dtype=np.uint64).reshape(-1, BINS))
        place = np.cumsum(known) - 1
        set_keys = _signed(keys).take(pa.array(place, mask=~known))
        offsets = np.concatenate(([0], np.cumsum(known) * BANDS)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), set_keys, pa.ListArray.from_arrays(pa.array(offsets), _signed(bands.ravel()))],
            ["doc_id", "n_shingles", "shingle_set", "bands"],
        )


def _candidate_edges(signed: DataFrame) -> DataFrame:
    """Star-shaped edges between different sets that share a bucket."""
    members = signed.select("shingle_set", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("shingle_set").alias("hub"), F.max("shingle_set").alias("last"))
    hubs = stored(hubs.where("hub != last").drop("last"), "bucket-hubs")
    return members.join(hubs, "bucket").where("shingle_set != hub").select(
        F.col("shingle_set").alias("a"), F.col("hub").alias("b")
    )


def _as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of texts; rows that only share a doc_id with the text asked for are left out."""
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        keys = _signed([_set_key(s) if len(s) else 0 for s in sets])
        found = pa.RecordBatch.from_arrays(
            [
                batch.column("shingle_set"), batch.column("component"), batch.column("blocks"),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ],
            ["shingle_set", "component", "blocks", "shingles"],
        )
        yield found.filter(pc.equal(keys, found.column("shingle_set")))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all given sets, as a matrix."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    number = np.cumsum(common) - 1
    keep = common[column]
    rows, column = rows[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    shared, width = np.zeros((len(sets), len(sets)), dtype=np.float32), 4096
    for begin in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, (begin, begin + width))
        table = np.zeros((len(sets), width), dtype=np.float32)
        table[rows[a:b], column[a:b] - begin] = 1
        shared += table @ table.T
    sizes = [len(s) for s in sets]
    shared[np.arange(len(sets)), np.arange(len(sets))] = sizes
    return shared.astype(np.int64)


def _confirm(group: pa.Table) -> pa.Table:
    """Links between similar sets of a group: one from each set to the first that leads to it."""
    keys = group.column("shingle_set").to_numpy()
    keys, at = np.unique(keys, return_index=True)
    sets = [np.frombuffer(x, dtype=np.uint64) for x in group.column("shingles").take(pa.array(at)).to_pylist()]
    shared, sizes = shared_counts(sets), np.array([len(s) for s in sets])
    linked = 100 * shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared)
    links, unseen = [], np.ones(len(keys), dtype=bool)
    while unseen.any():
        reached = [int(np.argmax(unseen))]
        unseen[reached[0]] = False
        for i in reached:
            new = np.flatnonzero(linked[i] & unseen)
            unseen[new] = False
            reached.extend(new.tolist())
            links.extend((keys[i], keys[j]) for j in new)
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _confirmed_links(docs: DataFrame, signed: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between similar sets, found by comparing the sets of each candidate group.

    A group of more than BLOCK_SETS sets is dealt into blocks, and each pair of
    blocks is a task of its own.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    first = signed.where("shingle_set is not null").groupBy("shingle_set").agg(F.min("doc_id").alias("doc_id"))
    chosen = groups.withColumnRenamed("node", "shingle_set").join(blocks, "component").join(first, "shingle_set")
    texts = docs.join(chosen, "doc_id").select("shingle_set", "component", "blocks", "text")
    sets = texts.mapInArrow(_as_sets, "shingle_set long, component long, blocks int, shingles binary")
    own = F.pmod("shingle_set", "blocks")
    return (
        sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least(own, "other"), "high": F.greatest(own, "other")})
        .select("component", "low", "high", "shingle_set", "shingles")
        .groupBy("component", "low", "high").applyInArrow(_confirm, "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    Two documents are linked when their shingle sets share at least SIMILARITY
    hundredths of their union. Returns for each row of `docs` its doc_id,
    n_shingles (size of its set), component_id (the smallest doc_id of its
    group) and kept (whether that is its own). Null and empty texts, and texts
    of white space, have no shingles and are groups of their own. Only the columns
    doc_id (a whole number) and text are read. Repeated rows fall into one
    group; rows that share a doc_id but not their text are compared each on its own. A
    null doc_id never names a group that has another; a text that occurs
    only without a doc_id is grouped with equal ones, not with similar ones.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        docs.mapInArrow(_sign, "doc_id long, n_shingles long, shingle_set long, bands array<long>"), "signatures"
    )
    candidates = stored(connected_components(_candidate_edges(signed)), "candidate-groups")
    links = connected_components(_confirmed_links(docs, signed, candidates))
    first = signed.where("shingle_set is not null").groupBy("shingle_set").agg(F.min("doc_id").alias("first_id"))
    sets = stored(
        first.join(links.withColumnRenamed("node", "shingle_set"), "shingle_set", "left")
        .withColumn("component", F.coalesce("component", "shingle_set")),
        "shingle-sets",
    )
    named = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(sets.join(named, "component").select("shingle_set", "component_id"), "named-sets")
    return (
        signed.select("doc_id", "n_shingles", "shingle_set").join(named, "shingle_set", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, columns unchanged.

    The document with the smallest doc_id stays. Rows that repeat its doc_id stay with it.
    """
    kept = near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
