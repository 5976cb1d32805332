"""Exact nearest vectors by distributed histogram selection.

Every task scores its vectors against all queries of a block. Histograms of
the scores are added up over all tasks, and the bin that holds a query's kth best
score is cut into finer bins, until the kth score is known exactly. A last pass keeps
what reaches it and breaks ties by vector id.

A task leaves out of its histograms what lies below its own k best scores: it
can't be among the best of all. So a task sends k entries per query at most,
however many vectors it scores or copies of one vector there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.plans.tables import read_table

#: Histogram bins per query and pass.
BINS = 4096
#: Queries that all tasks score at once, and vectors that a task scores at once.
QUERY_BLOCK, VECTOR_BLOCK = 4096, 1024
#: Stands for the score of a vector that is no candidate.
NOTHING = np.iinfo(np.int64).min


def quantized(vector: Column) -> Column:
    """Each component times 256, rounded down; null if one is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~odd & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


class QueryBlock:
    """Queries of equal length, and for each the range of scores in which its kth best lies.

    The range starts at `low` and has BINS bins of `width` scores. Once the kth best
    score is known, `low` is that score and `width` 0.
    """

    def __init__(self, ids: list[int], vectors: list[list[int]], largest: int, k: int):
        self.ids, self.vectors, self.k = np.array(ids, dtype=np.int64), np.array(vectors, dtype=np.int64), k
        reach = np.abs(self.vectors).sum(axis=1) * largest
        self.kind = np.float64 if int(reach.max()) < 2**53 else np.int64  # doubles are faster, and exact so far
        self.low, self.width = -reach, (2 * reach) // BINS + 1

    def scores(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        scores = (self.vectors.astype(self.kind) @ vectors.T.astype(self.kind)).astype(np.int64)
        scores[self.ids[:, None] == ids[None, :]] = NOTHING
        return scores

    def refine(self, bins: dict[int, int]) -> None:
        """Narrow the ranges to the given bins; a query without one has fewer than k candidates."""
        for i in np.flatnonzero(self.width):
            if i in bins:
                self.low[i] += bins[i] * self.width[i]
                self.width[i] = 0 if self.width[i] == 1 else (self.width[i] - 1) // BINS + 1
            else:
                self.low[i], self.width[i] = NOTHING + 1, 0


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the given length, as arrays of bounded size."""
    for batch in batches:
        batch = batch.filter(pa.array(np.diff(batch.column("vector").offsets.to_numpy()) == length))
        for begin in range(0, len(batch), VECTOR_BLOCK):
            part = batch.slice(begin, VECTOR_BLOCK)
            yield part.column("vec_id").to_numpy(), part.column("vector").flatten().to_numpy().reshape(-1, length)


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    return scores if scores.shape[1] <= k else np.partition(scores, scores.shape[1] - k, axis=1)[:, -k:]


def _histogram(block) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = block.value
        best = np.full((len(own.ids), 1), NOTHING)
        for ids, vectors in _parts(batches, own.vectors.shape[1]):
            best = _highest(np.concatenate((best, _highest(own.scores(ids, vectors), own.k)), axis=1), own.k)
        low, width = own.low[:, None], own.width[:, None]
        query, at = np.nonzero((best >= low) & (best != NOTHING) & (width > 0))
        # What lies over the range counts as its top bin's successor.
        number = np.minimum((best[query, at] - own.low[query]) // own.width[query], BINS)
        cells, counts = np.unique(np.stack((query, number)), axis=1, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cells[0]), pa.array(cells[1]), pa.array(counts)], ["query", "bin", "n"])

    return count


def _kth_bins(vectors: DataFrame, block, k: int) -> dict[int, int]:
    """The bin of each query's kth best score."""
    down = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    totals = vectors.mapInArrow(_histogram(block), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
    reached = totals.withColumn("so_far", F.sum("n").over(down)).where(F.col("so_far") >= k)
    return {row["query"]: row["bin"] for row in reached.groupBy("query").agg(F.max("bin").alias("bin")).collect()}


def _selection(block) -> Callable:
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = block.value
        kept = [np.empty(0, dtype=np.int64)] * 3
        for ids, vectors in _parts(batches, own.vectors.shape[1]):
            scores = own.scores(ids, vectors)
            query, at = np.nonzero((scores >= own.low[:, None]) & (scores != NOTHING))
            kept = [np.concatenate(x) for x in zip(kept, (query, ids[at], scores[query, at]))]
            order = np.lexsort((kept[1], -kept[2], kept[0]))
            kept = [x[order] for x in kept]
            place = np.arange(len(order)) - np.searchsorted(kept[0], kept[0])
            kept = [x[place < own.k] for x in kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array(own.ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])], ["query_id", "vec_id", "score"]
        )

    return select


def _query_blocks(queries: DataFrame, largest: int, k: int) -> Iterator[QueryBlock]:
    ids, vectors = [], []
    for row in queries.orderBy(F.size("vector"), "vec_id").toLocalIterator():
        if ids and (len(ids) == QUERY_BLOCK or len(row["vector"]) != len(vectors[-1])):
            yield QueryBlock(ids, vectors, largest, k)
            ids, vectors = [], []
        ids.append(row["vec_id"])
        vectors.append(row["vector"])
    if ids:
        yield QueryBlock(ids, vectors, largest, k)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the largest inner products with each query.

    Both tables have vec_id (unique among queries) and vector, an array of whole
    numbers as `quantized` makes them. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id. Null vectors and a null vec_id take no
    part; a query is compared with vectors of its own length, but not with its own
    vec_id. With fewer than k candidates, all are returned. Repeated rows are
    candidates of their own. Scores must fit into 64 bits.

    Queries are taken in blocks of bounded size, each against all vectors.
    """
    session = vectors.sparkSession
    vectors = vectors.select("vec_id", "vector").where("vector is not null and vec_id is not null")
    queries = queries.select("vec_id", "vector").where("vector is not null and vec_id is not null")
    largest = vectors.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    found = session.createDataFrame([], "query_id long, vec_id long, score long")
    for own in _query_blocks(queries, largest, k):
        while own.width.any():
            own.refine(_kth_bins(vectors, session.sparkContext.broadcast(own), k))
        found = found.union(vectors.mapInArrow(_selection(session.sparkContext.broadcast(own)), found.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    table = read_table(spark, tables_dir, "embeddings")
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"), quantized(F.col("embedding")).alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5)
