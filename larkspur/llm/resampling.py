"""Draw the documents that resemble a target text collection, by importance resampling.

Words fall into hashed buckets. A bucket's gain says how much more frequent its words
are in the target than in the corpus; a document's weight is the mean gain of its words.
Gumbel noise, fixed by the document's id, turns the highest sums of weight and noise into a
sample without replacement in proportion to the documents' importance.

The sum that separates drawn documents from others is found without sorting all of them: a
quantile sketch brackets it, exact counts outside the bracket confirm or widen it, and
only the bracket is sorted. What the driver and each task hold is one array of BUCKETS numbers.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.vocabulary import WordChunk, word_chunks
from larkspur.operators.ranking import numbered
from larkspur.plans.tables import read_table
from larkspur.sources.store import stored

BUCKETS = 10_000
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEED = 2024
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
#: Share of the others to draw, in percent.
PERCENT = 10
#: How far the first bracket reaches to either side of the cut, as a share of the documents.
MARGIN = 0.005


def _buckets(chunk: WordChunk) -> np.ndarray:
    """The bucket of every word of a chunk."""
    sums = [zlib.crc32(word) % BUCKETS for word in chunk.distinct.cast(pa.binary()).to_pylist()]
    return np.array(sums, dtype=np.int64)[chunk.codes]


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for chunk in word_chunks(pc.ascii_lower(batch.column("text")), SEPARATORS):
            found += np.bincount(_buckets(chunk), minlength=BUCKETS)
    places = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found[places])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all texts (column text) fall into each bucket."""
    counted = texts.select("text").mapInArrow(_bucket_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of each bucket's share of the target over its share of the corpus, floored.

    Every bucket counts one word more than it holds, so empty ones have a gain too.
    """
    every, wanted = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [math.floor(1000 * math.log((t + 1) * every / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())]
    )


def _weigher(gains):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(pc.ascii_lower(batch.column("text")), SEPARATORS):
                counts = np.bincount(chunk.owner, minlength=chunk.texts)
                ends = np.append(0, np.cumsum(gains.value[_buckets(chunk)]))[np.append(0, np.cumsum(counts))]
                weights = np.diff(ends) // np.maximum(counts, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.row, chunk.texts), pa.array(counts), pa.array(weights)],
                    ["doc_id", "n_features", "weight"],
                )

    return weigh


def importance_scores(docs: DataFrame, target: DataFrame) -> DataFrame:
    """How much each document of `docs` (doc_id, text) resembles the texts of `target`, with noise.

    Returns doc_id, n_features (words), weight and score, the sum of weight and noise. Texts without
    words and null texts weigh 0. Rows that repeat a doc_id are scored each; a null id has noise of its own.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weigher(gains), "doc_id long, n_features long, weight long"
    )
    drawn = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**32)
    return weighed.withColumn("score", F.col("weight") + F.floor(F.lit(-1000) * F.ln(-F.ln(uniform))))


def _bracket(eligible: DataFrame) -> tuple[int, int, int, int]:
    """Scores (low, high) that enclose the cut, how many documents are above `high`, and how many to draw."""
    cut = 1 - PERCENT / 100
    total, edges = eligible.agg(
        F.count("*"), F.percentile_approx("score", F.array(F.lit(cut - MARGIN), F.lit(cut + MARGIN)), F.lit(1000))
    ).first()
    drawn = total * PERCENT // 100
    if not drawn:
        return 0, 0, 0, 0
    low, high = edges
    while True:
        above, inside = eligible.agg(
            F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))
        ).first()
        if above < drawn <= above + inside:
            return low, high, above, drawn
        wider = high - low + 1
        low, high = (low, high + wider) if above >= drawn else (low - wider, high)


def with_ranks(scored: DataFrame) -> DataFrame:
    """`scored` (doc_id, n_features, score) with `rank`: 1, 2, 3 … for drawn documents, null for others.

    Of the documents with LEAST_WORDS, PERCENT (rounded down) are drawn, highest scores first and
    smaller doc_ids before larger ones on ties. `scored` is read several times; pass a stored table.
    """
    eligible = F.col("n_features") >= LEAST_WORDS
    low, high, above, drawn = _bracket(scored.where(eligible))
    undrawn = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return scored.select("*", undrawn)
    order = [F.desc("score"), F.asc("doc_id")]
    first = numbered(scored.where(eligible & (F.col("score") > high)), order, "rank")
    edge = numbered(scored.where(eligible & F.col("score").between(low, high)), order, "rank")
    place = F.col("rank") + above
    return (
        first.unionByName(edge.withColumn("rank", F.when(place <= drawn, place)))
        .unionByName(scored.where(~eligible | (F.col("score") < low)).select("*", undrawn))
    )


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its place in the sample."""
    docs, target = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return with_ranks(stored(importance_scores(docs, target), "importance-scores"))
