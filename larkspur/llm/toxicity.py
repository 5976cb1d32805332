"""Toxicity of whole texts by their nearest labelled examples.

Texts and examples are TF-IDF vectors of all their words, with document frequencies counted
over the whole corpus. A word weighs more the closer the examples tie it to toxicity: an
insult in a long text would otherwise drown in ordinary words. A text's score comes from the
examples with the largest cosines, which vote by similarity; a monotone curve, fitted to the
examples' own left-one-out votes, turns votes into probabilities.

The examples lie in an inverted index cut into blocks. The largest weight of each frequent word in
a block bounds what a block can reach, so blocks that can't hold a nearer example
are skipped and the result is still exact.

Examples are a bounded sample (MOST_EXAMPLES for each label); all else covers all documents.
Tasks build the index and write it to the shared folder, from where each worker loads it; the
driver holds counts and the examples' votes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.words import ALPHANUMERIC, hashed_words
from larkspur.plans.tables import read_table
from larkspur.session import fresh_work_dir
from larkspur.sources.store import stored

MOST_EXAMPLES = 10_000
NEIGHBOURS = 15
#: Log-likelihood ratio between a word and the toxic label at which the word has half its extra weight.
#: Of a million unrelated words, one reaches 24 by chance.
ASSOCIATION = 30.0
#: Weight of words that have nothing to do with the label, as a share of the extra weight.
ORDINARY = 0.1
#: Examples in a block of the index, and texts that are compared at a time.
BLOCK, TEXTS = 128, 64
#: Most files that hold a table which every worker loads.
SHARED_FILES = 8
#: A word in more than one of so many examples lies in the blocks' matrices, others have postings.
COMMON = 16
#: Share of the blocks that are searched in any case.
FIRST = 0.2


def _word_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct words of each text, as signed hashes, and how often each occurs."""
    for chunk in hashed_words(texts, ALPHANUMERIC):
        hashes = chunk.hashes.view(np.int64)
        for a, b in zip(chunk.first[:-1].tolist(), chunk.first[1:].tolist()):
            yield np.unique(hashes[a:b], return_counts=True)


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*parts, np.empty(0, np.int64)]), kind))


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted = list(_word_counts(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), _lists([w for w, _ in counted], pa.int64()),
             _lists([n.astype(np.int64) for _, n in counted], pa.int64())],
            ["doc_id", "toxic", "words", "counts"],
        )


def _places(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are known, and where in the sorted array of known ones."""
    if not len(known):
        return np.zeros(len(words), dtype=bool), np.empty(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    same = known[at] == words
    return same, at[same]


def _shared_table(table: DataFrame, purpose: str) -> tuple[str, ...]:
    """Write a table of a few partitions for workers to load whole, by the returned file names, which keep its order."""
    context, path = table.sparkSession.sparkContext, fresh_work_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(folder)
    parts = sorted((f.getPath() for f in files if f.getPath().getName().startswith("part-")), key=lambda part: part.getName())
    for part in parts:
        context.addFile(part.toString())
    return tuple(part.getName() for part in parts)


def _loaded_table(files: tuple[str, ...], *columns: str) -> pa.Table:
    return pa.concat_tables(pq.read_table(SparkFiles.get(f), columns=list(columns)) for f in files)


def _frequencies(vocabulary: tuple[str, ...]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.sort(_loaded_table(vocabulary, "word")["word"].to_numpy())
        found = np.zeros(len(known), dtype=np.int64)
        for batch in batches:
            for words, _ in _word_counts(batch.column("text")):
                found[_places(known, words)[1]] += 1
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(known[places]), pa.array(found[places])], ["word", "n"])

    return count


def _relevance(toxic: Column, documents: Column, all_toxic: int, all_documents: int) -> Column:
    """How closely examples tie a word to the toxic label, from ORDINARY to 1 more.

    Rises with the log-likelihood ratio for words that are more frequent in toxic examples.
    """
    if not 0 < all_toxic < all_documents:
        return F.lit(ORDINARY)

    def term(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    share = all_toxic / all_documents
    clean, rest = documents - toxic, F.lit(all_documents) - documents
    ratio = 2 * (
        term(toxic, documents * share) + term(clean, documents * (1 - share))
        + term(all_toxic - toxic, rest * share) + term(all_documents - all_toxic - clean, rest * (1 - share))
    )
    strength = F.when(toxic > documents * share, F.pow(ratio / ASSOCIATION, 4)).otherwise(0.0)
    return ORDINARY + strength / (1 + strength)


def _postings(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of some slices, one slice after the other."""
    return np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ExampleIndex:
    """Labelled examples by word, in blocks that share their plainest word (so, mostly, a language) and their strongest."""

    def __init__(self, words: pa.Table, vectors: pa.Table):
        words = words.sort_by("word")
        self.words, self.weights = words["word"].to_numpy(), words["weight"].to_numpy()
        self.ids, self.toxic = vectors["doc_id"].to_numpy(), vectors["toxic"].to_numpy().astype(np.float64)
        self.at, self.values = (np.concatenate([np.empty(0, k), *(x.flatten() for x in vectors[c].chunks)]) for c, k in (("places", "i"), ("values", "f")))
        self.begin = np.append(0, np.cumsum(pc.list_value_length(vectors["places"]).to_numpy(), dtype=np.int64))
        self.blocks = -(-len(vectors) // BLOCK)
        del vectors
        pa.default_memory_pool().release_unused()
        count = np.bincount(self.at, minlength=len(self.words))
        frequent = count * COMMON > len(self.ids)
        count[frequent] = 0
        self.first = np.append(0, np.cumsum(count))
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
        self.highest = np.zeros((self.blocks, int(frequent.sum())), dtype=np.float32)
        # Each posting is one 64-bit value, a row and a share, so that joining slices copies both at once.
        places, postings, done, self.dense = np.empty(self.first[-1], np.int32), np.empty((self.first[-1], 2), np.int32), 0, []
        for block, start in enumerate(range(0, len(self.ids), BLOCK)):
            edges = self.begin[start : start + BLOCK + 1]
            at, values = self.at[edges[0] : edges[-1]], self.values[edges[0] : edges[-1]]
            row = np.repeat(np.arange(len(edges) - 1, dtype=np.int32), np.diff(edges))
            dense = frequent[at]
            column, word = np.unique(self.column[at[dense]], return_inverse=True)
            matrix = np.zeros((len(column), BLOCK), dtype=np.float32)
            matrix[word, row[dense]] = values[dense]
            self.dense.append((column, matrix))
            self.highest[block, column] = matrix.max(axis=1)
            own = slice(done, done := done + int((~dense).sum()))
            places[own], postings[own, 0], postings[own, 1] = at[~dense], row[~dense] + start, values[~dense].view(np.int32)
        self.postings = postings.view(np.int64).ravel()[np.argsort(places, kind="stable")]

    def vector(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tf_idf(self.words, self.weights, words, counts)

    def _sums(self, texts: list[tuple[np.ndarray, np.ndarray]], but: list[int] | None) -> np.ndarray:
        """Cosines of texts and examples in single precision; -1 in blocks that can't hold a near one.

        Rare words are summed first; with a block's highest weights of common words they bound
        what it can reach. Blocks below the cosine of the last neighbour in others are skipped.
        """
        queries = np.zeros((len(texts), self.highest.shape[1]), dtype=np.float32)
        sums = np.zeros((len(texts), self.blocks * BLOCK), dtype=np.float32)
        for query, own, (at, values) in zip(queries, sums, texts):
            column = self.column[at]
            query[column[column >= 0]] = values[column >= 0]
            begin, end = self.first[at], self.first[at + 1]
            found = np.concatenate([self.postings[:0], *(self.postings[a:b] for a, b in zip(begin.tolist(), end.tolist()) if b > a)])
            shares = found.view(np.float32)[1::2] * np.repeat(values.astype(np.float32), end - begin)
            own += np.bincount(found.view(np.int32)[::2], shares, len(own))
        if but:
            sums[np.arange(len(texts)), but] = 0
        by_block = sums.reshape(len(texts), self.blocks, BLOCK)
        bounds = by_block.max(axis=2) + queries @ self.highest.T
        left = np.ones(bounds.shape, dtype=bool)
        for share in (FIRST, 1.0):  # the most promising blocks first: they tell which others may be skipped
            best = np.where(left, 0, by_block.max(axis=2))
            least = np.partition(best, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS] if self.blocks > NEIGHBOURS else np.zeros(len(texts))
            least = np.maximum(least, np.quantile(bounds, 1 - share, axis=1)) if share < 1 and self.blocks else least
            near = left & (bounds >= least[:, None] - 1e-5)
            for block, (own, (column, matrix)) in enumerate(zip(near.T, self.dense)):
                if own.any():
                    by_block[own, block] += queries[own][:, column] @ matrix
            left &= ~near
        by_block[left] = -1
        if but:
            sums[np.arange(len(texts)), but] = -1
        return sums

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], but: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and cosines of each text's nearest examples, without the one at its place in `but`.

        Examples that could be among the nearest are summed again in double precision, so
        results don't depend on the other texts.
        """
        whole = np.zeros(len(self.words))
        for own, (at, values) in zip(self._sums(texts, but), texts):
            best = own.reshape(self.blocks, BLOCK).max(axis=1)
            least = np.partition(best, -NEIGHBOURS)[-NEIGHBOURS] if self.blocks > NEIGHBOURS else 0.0
            rows = np.flatnonzero(own > max(least - 1e-5, 0.0))
            if len(rows) > NEIGHBOURS:
                rows = rows[own[rows] >= np.partition(own[rows], -NEIGHBOURS)[-NEIGHBOURS] - 1e-5]
            whole[at] = values
            sizes = self.begin[rows + 1] - self.begin[rows]
            posting = _postings(self.begin[rows], sizes)
            shares = whole[self.at[posting]] * self.values[posting]
            scores = np.bincount(np.repeat(np.arange(len(rows)), sizes), shares, len(rows)).round(9)
            whole[at] = 0
            near = np.lexsort((self.ids[rows], -scores))[:NEIGHBOURS]
            yield rows[near], scores[near]


def tf_idf(known: np.ndarray, weights: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text's known words and their TF-IDF weights, of length 1 together."""
    same, at = _places(known, words)
    values = (1 + np.log(counts[same])) * weights[at]
    return at, values / max(np.sqrt(values @ values), 1e-12)


def _vote(toxic: np.ndarray, scores: np.ndarray) -> float:
    """The toxic share of neighbours, weighted by squared cosine."""
    strength = scores**2
    return float(strength @ toxic / strength.sum()) if strength.any() else 0.0


def _monotone(votes: np.ndarray, toxic: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to weighted labels (isotonic regression), pulled slightly off 0 and 1."""
    pools: list[list[float]] = []
    for vote in np.unique(votes):
        own = votes == vote
        pools.append([float(vote), float(vote), float(sizes[own] @ toxic[own]), float(sizes[own].sum())])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, good, size = pools.pop()
            pools[-1][1:] = [last, pools[-1][2] + good, pools[-1][3] + size]
    levels = [(good + 0.5) / (size + 1) for _, _, good, size in pools]
    return np.array([x for p in pools for x in p[:2]]), np.maximum.accumulate(np.repeat(levels, 2))


def _vectors(weights: tuple[str, ...]):
    """Each example as places of its words among all words, in order, and their weights."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _loaded_table(weights, "word", "weight").sort_by("word")
        known, weight = table["word"].to_numpy(), table["weight"].to_numpy()
        for batch in batches:
            lists = [batch.column(c) for c in ("words", "counts")]
            ends = np.append(0, np.cumsum(lists[0].value_lengths().to_numpy()))
            words, counts = (x.flatten().to_numpy() for x in lists)
            found = [tf_idf(known, weight, words[a:b], counts[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            kinds = [(at[np.argmin(weight[at])], at[np.argmax(values)]) if len(at) else (-1, -1) for at, values in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), *(pa.array(k, pa.int64()) for k in zip(*kinds)),
                 _lists([at for at, _ in found], pa.int32()), _lists([values for _, values in found], pa.float32())],
                ["doc_id", "toxic", "plainest", "strongest", "places", "values"],
            )

    return weigh


@dataclass
class ToxicityModel:
    """Names of the index's files, and the curve from votes to chances."""

    words: tuple[str, ...]
    vectors: tuple[str, ...]
    votes: np.ndarray
    chances: np.ndarray
    without: float  # chance of texts that share no word with an example

    def judge(self, index: ExampleIndex, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, np.ndarray]]:
        """The chance that each text (words and counts) is toxic, and the ids of its nearest examples."""
        for rows, scores in index.nearest([index.vector(*text) for text in texts]):
            vote = _vote(index.toxic[rows], scores)
            yield float(np.interp(vote, self.votes, self.chances)) if len(rows) else self.without, index.ids[rows]


def example_index(words: tuple[str, ...], vectors: tuple[str, ...]) -> ExampleIndex:
    """A task's copy of the index. Tasks don't share it, so that it leaves the worker's memory with them."""
    return ExampleIndex(
        _loaded_table(words, "word", "weight"), _loaded_table(vectors, "doc_id", "toxic", "places", "values")
    )


def _own_votes(words: tuple[str, ...], vectors: tuple[str, ...]):
    """The vote of each example's nearest others."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = example_index(words, vectors)
        for batch in batches:
            for part in batched(batch.column("place").to_pylist(), TEXTS):
                texts = [(index.at[a:b], index.values[a:b].astype(np.float64)) for a, b in zip(index.begin[list(part)], index.begin[np.array(part) + 1])]
                votes = [_vote(index.toxic[rows], scores) for rows, scores in index.nearest(texts, list(part))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(index.toxic[list(part)].astype(np.int64)), pa.array(votes, pa.float64())], ["toxic", "vote"]
                )

    return vote


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Index the examples that `labels` (doc_id, toxic 0 or 1) names among `docs`.

    Of each label, the MOST_EXAMPLES documents first by a hash of their id are
    taken; equal texts count as one example, toxic if one of them is. Rows
    with a null are no examples.
    """
    session = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.where("doc_id is not null and toxic in (0, 1)")
    totals = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    chosen = [labels.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES) for x in (0, 1)]
    texts = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").where("text is not null")
    texts = texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    examples = stored(texts.mapInArrow(_with_words, "doc_id long, toxic int, words array<long>, counts array<long>"), "examples")
    toxic, documents = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()

    vocabulary = stored(
        examples.select("toxic", F.explode("words").alias("word")).groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("documents")), "example-words",
    )
    known = _shared_table(vocabulary.select("word").coalesce(SHARED_FILES), "known-words")
    counted = docs.select("text").mapInArrow(_frequencies(known), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rarity = F.ln((1 + docs.count()) / (1 + F.col("n"))) + 1
    weight = rarity * _relevance(F.col("toxic"), F.col("documents"), toxic, documents)
    words = _shared_table(vocabulary.join(counted, "word").select("word", weight.alias("weight")).coalesce(SHARED_FILES), "word-weights")
    vectors = "doc_id long, toxic int, plainest long, strongest long, places array<int>, values array<float>"
    alike = ("plainest", "strongest", "doc_id")
    vectors = examples.mapInArrow(_vectors(words), vectors).repartitionByRange(SHARED_FILES, *alike).sortWithinPartitions(*alike)
    vectors = _shared_table(vectors.drop("plainest", "strongest"), "example-vectors")

    places = session.range(documents).withColumnRenamed("id", "place")
    found = places.mapInArrow(_own_votes(words, vectors), "toxic long, vote double").orderBy("vote", "toxic").toArrow()
    taken = {x: min(n, MOST_EXAMPLES) for x, n in totals.items()}
    sizes = np.array([totals[x] / taken[x] if taken.get(x) else 1.0 for x in (0, 1)])
    labels_found = found["toxic"].to_numpy()
    own = sizes[labels_found]
    without = float(own @ labels_found / own.sum()) if documents else 0.0
    return ToxicityModel(words, vectors, *_monotone(found["vote"].to_numpy(), labels_found, own), without)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with `toxicity` (0 to 1) and `toxicity_evidence`, ids of the nearest examples, nearest first.

    Every row stays. A null or empty text, like any other that shares no word with an example, gets
    the share of toxic texts among the labelled, and no evidence. Columns with these names are replaced.
    """
    docs = docs.drop("toxicity", "toxicity_evidence")
    schema = docs.withColumns({"toxicity": F.lit(0.0), "toxicity_evidence": F.array().cast("array<long>")}).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = example_index(model.words, model.vectors)
        for batch in batches:
            found = [x for part in batched(_word_counts(batch.column("text")), TEXTS) for x in model.judge(index, list(part))]
            scores = pa.array([chance for chance, _ in found], pa.float64())
            evidence = _lists([ids for _, ids in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores, evidence], schema.names)

    return docs.mapInArrow(score, schema)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are more likely not toxic, columns unchanged."""
    return score_toxicity(docs, learn_toxicity(docs, labels)).where("toxicity < 0.5").select(*docs.columns)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.col("toxicity_evidence").alias("evidence"),
    )
