"""Tell the language of every word of a text, and so of the text, where languages alternate.

A linear-chain conditional random field labels the words of a text in turn. It weighs how a
word is written (its first, last and inner letters), in which languages the lexicon knows it, and
the labels of its neighbours; the forward-backward algorithm gives each word's chances.

The lexicon counts the words of all labelled documents in an array of fixed size. The other
weights are learned from a bounded sample: PIECES stretches of PIECE_WORDS words from each
of MOST_EXAMPLES documents a language. Documents carry one label each, so stretches of
different documents are joined, which teaches the model how languages take turns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.vocabulary import word_chunks
from larkspur.llm.words import mix
from larkspur.plans.tables import read_table

#: Words are runs of letters with their accents.
SEPARATORS = r"[^\p{L}\p{M}]+"
UNKNOWN = "und"
#: Slots of the lexicon and of the weights of letter runs, which are hashed into them.
LEXICON_BITS, GRAM_BITS = 18, 17
#: Letter runs of so many characters, word ends included, are features.
GRAMS = (2, 3, 4)
MOST_EXAMPLES, PIECES, PIECE_WORDS, LONGEST_WORD = 500, 4, 24, 40
#: Stretches that are joined to a training text, passes over all of them, and the step of a pass.
JOINED, PASSES, STEP = 4, 40, 0.5
#: A chain never runs over more words, so that long texts are labelled in parallel.
STRETCH = 256


def _slots(words: pa.Array) -> np.ndarray:
    """The lexicon slot of each word."""
    sums = np.array([zlib.crc32(w) for w in words.cast(pa.binary()).to_pylist()], dtype=np.int64)
    return sums & ((1 << LEXICON_BITS) - 1)


def letter_runs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of GRAMS characters in each word between its end marks, and the word of each run."""
    text = "".join(f"\x02{word}\x03" for word in words.to_pylist())
    letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    word = np.cumsum(letters == 2) - 1
    runs, owners, value = [], [], letters
    for n in range(2, max(GRAMS) + 1):
        value = value[:-1] * np.uint64(0x110001) + letters[n - 1 :]
        if n in GRAMS:
            inside = word[: len(value)] == word[n - 1 :]
            runs.append(mix(value[inside] + np.uint64(n)) >> np.uint64(64 - GRAM_BITS))
            owners.append(word[: len(value)][inside])
    return np.concatenate(runs).astype(np.int64), np.concatenate(owners)


def forward_backward(
    emission: np.ndarray, first: np.ndarray, size: np.ndarray, turns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each label before and after a word's own place in its chain is known to both sides.

    `emission` has a row for each word, `turns` the factor of each label after another. Chain `i` owns
    `size[i]` rows from `first[i]` on. Returns the forward factors and the backward factors
    by word; their product is in proportion to the chances. All chains advance together.
    """
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    ahead = emission / emission.sum(axis=1, keepdims=True)
    behind = np.ones_like(emission)
    steps = range(1, int(size[0]) if len(size) else 0)
    running = [int(np.searchsorted(-size, -step)) for step in steps]  # chains with more than `step` words
    for step, n in zip(steps, running):
        at = first[:n] + step
        new = emission[at] * (ahead[at - 1] @ turns)
        ahead[at] = new / new.sum(axis=1, keepdims=True)
    for step, n in zip(reversed(steps), reversed(running)):
        at = first[:n] + step
        new = (emission[at] * behind[at]) @ turns.T
        behind[at - 1] = new / new.sum(axis=1, keepdims=True)
    return ahead, behind


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """What words say of their language, and how languages follow each other."""

    languages: list[str]
    lexicon: np.ndarray  # log frequency of each slot in each language, less the mean over languages
    trust: float  # weight of the lexicon
    grams: np.ndarray  # weight of each hashed letter run for each language
    turns: np.ndarray  # weight of each language after another

    def emissions(self, words: pa.Array) -> np.ndarray:
        """The factor of each language for each word by itself."""
        runs, word = letter_runs(words)
        many = np.maximum(np.bincount(word, minlength=len(words)), 1)
        written = [np.bincount(word, own[runs], len(words)) / many for own in self.grams.T]
        score = np.stack(written, axis=1) + self.trust * self.lexicon[_slots(words)]
        return np.exp(score - score.max(axis=1, keepdims=True)) + 1e-9

    def word_chances(self, words: pa.Array, codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Chances of each language for each word; words with one owner, next to each other, are a text."""
        place = np.arange(len(codes))
        begin = np.flatnonzero(np.diff(owner, prepend=-1))
        begin = np.flatnonzero((place - np.repeat(begin, np.diff(np.append(begin, len(codes))))) % STRETCH == 0)
        size = np.diff(np.append(begin, len(codes)))
        ahead, behind = forward_backward(self.emissions(words)[codes], begin, size, np.exp(self.turns))
        return _normalised(ahead * behind)


def train(languages: list[str], lexicon: np.ndarray, pieces: list[tuple[int, list[str]]]) -> LanguageModel:
    """Learn the weights from (language, words) stretches by gradient ascent on the labels' likelihood."""
    n = len(languages)
    model = LanguageModel(languages, lexicon, 1.0, np.zeros((1 << GRAM_BITS, n)), np.eye(n))
    order = np.random.default_rng(0).permutation(len(pieces))
    words = pa.array([w for i in order for w in pieces[i][1]], pa.string()).dictionary_encode()
    if not len(words):
        return model
    codes, words = words.indices.to_numpy(), words.dictionary
    sizes = np.array([len(pieces[i][1]) for i in order])
    label = np.repeat([pieces[i][0] for i in order], sizes)
    chain = np.repeat(np.arange(len(order)) // JOINED, sizes)
    begin = np.flatnonzero(np.diff(chain, prepend=-1))
    size = np.diff(np.append(begin, len(codes)))
    later = np.flatnonzero(np.diff(chain) == 0) + 1
    seen = np.bincount(label[later - 1] * n + label[later], minlength=n * n).reshape(n, n)
    runs, word = letter_runs(words)
    many = np.maximum(np.bincount(word, minlength=len(words)), 1)
    known = lexicon[_slots(words)]
    squares = [np.full_like(model.grams, 1e-8), 1e-8, np.full((n, n), 1e-8)]
    for _ in range(PASSES):
        emission, turns = model.emissions(words)[codes], np.exp(model.turns)
        ahead, behind = forward_backward(emission, begin, size, turns)
        error = -_normalised(ahead * behind)
        error[np.arange(len(label)), label] += 1
        by_word = np.stack([np.bincount(codes, e, len(words)) for e in error.T], axis=1)
        shares = by_word / many[:, None]
        pairs = ahead[later - 1][:, :, None] * turns * (emission[later] * behind[later])[:, None, :]
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        slopes = [
            np.stack([np.bincount(runs, s[word], 1 << GRAM_BITS) for s in shares.T], axis=1) - 1e-3 * model.grams,
            float((by_word * known).sum()), seen - expected,
        ]
        squares = [a + b**2 for a, b in zip(squares, slopes)]
        steps = [STEP * b / np.sqrt(a) for a, b in zip(squares, slopes)]
        model.grams, model.trust, model.turns = model.grams + steps[0], model.trust + steps[1], model.turns + steps[2]
    return model


def _lexicon_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column("label").to_numpy()
        found: dict[int, np.ndarray] = {}
        for chunk in word_chunks(pc.utf8_lower(batch.column("text")), SEPARATORS):
            slot, own = _slots(chunk.distinct), label[chunk.row + chunk.owner]
            for i in np.unique(own).tolist():
                counts = np.bincount(slot[chunk.codes[own == i]], minlength=1 << LEXICON_BITS)
                found[i] = found.get(i, 0) + counts
        for i, counts in found.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array(np.full(len(slots), i)), pa.array(counts[slots])], ["slot", "label", "n"]
            )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of words, spread evenly over each text; words beyond LONGEST_WORD characters are left out."""
    for batch in batches:
        labels, label, pieces = batch.column("label").to_pylist(), [], []
        for chunk in word_chunks(pc.utf8_lower(batch.column("text")), SEPARATORS):
            ends = np.searchsorted(chunk.owner, np.arange(chunk.texts + 1))
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                for start in np.unique(np.linspace(a, max(a, b - PIECE_WORDS), PIECES).astype(int)):
                    words = chunk.distinct.take(pa.array(chunk.codes[start : min(start + PIECE_WORDS, b)])).to_pylist()
                    label.append(labels[chunk.row + i])
                    pieces.append([w for w in words if len(w) <= LONGEST_WORD])
        yield pa.RecordBatch.from_arrays([pa.array(label, pa.int64()), pa.array(pieces, pa.list_(pa.string()))], ["label", "words"])


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from documents (doc_id, text, lang) with one language each.

    Rows without a text or language teach nothing. The driver holds an array of the lexicon's
    size for each language and the sample.
    """
    session = labelled.sparkSession
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    languages = sorted(r[0] for r in labelled.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), 0.0, np.zeros((0, 0)), np.zeros((0, 0)))
    names = session.createDataFrame(list(enumerate(languages)), "label long, lang string")
    labelled = labelled.join(F.broadcast(names), "lang")
    counted = labelled.select("label", "text").mapInArrow(_lexicon_counts, "slot long, label long, n long")
    counted = counted.groupBy("slot", "label").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((1 << LEXICON_BITS, len(languages)), 0.5)
    counts[counted["slot"].to_numpy(), counted["label"].to_numpy()] += counted["n"].to_numpy()
    lexicon = np.log(counts / counts.sum(axis=0))
    lexicon -= lexicon.mean(axis=1, keepdims=True)
    # Of a frequent language only about thrice as many ids as are needed are ranked.
    sizes = labelled.groupBy("label").agg(F.count("*").alias("documents"))
    ids = labelled.select("label", "doc_id", F.xxhash64("doc_id").alias("draw")).join(F.broadcast(sizes), "label")
    ids = ids.where(F.pmod("draw", "documents") < 3 * MOST_EXAMPLES)
    by_hash = Window.partitionBy("label").orderBy("draw", "doc_id")
    chosen = ids.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= MOST_EXAMPLES)
    examples = labelled.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
    sample = examples.select("label", "text").mapInArrow(_pieces, "label long, words array<string>")
    pieces = sorted((r["label"], r["words"]) for r in sample.collect())
    return train(languages, lexicon.astype(np.float32), pieces)


LABELS = "lang_pred string, score double, spans array<struct<lang: string, words: int>>"
_SPAN = pa.struct([("lang", pa.string()), ("words", pa.int32())])


def _labelled(model: LanguageModel, texts: pa.Array) -> Iterator[list[pa.Array]]:
    """Language, score and spans of consecutive texts."""
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    for chunk in word_chunks(pc.utf8_lower(texts), SEPARATORS):
        own = texts.slice(chunk.row, chunk.texts)
        lettered = pc.match_substring_regex(own, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        many = np.bincount(chunk.owner, minlength=chunk.texts)
        if not model.languages or not len(chunk.codes):
            lettered[:] = False
            best, spans = np.zeros(chunk.texts, dtype=np.int64), pa.array([[]] * chunk.texts, pa.list_(_SPAN))
            score = np.zeros(chunk.texts)
        else:
            chances = model.word_chances(chunk.distinct, chunk.codes, chunk.owner)
            sums = np.stack([np.bincount(chunk.owner, c, chunk.texts) for c in chances.T], axis=1)
            best = sums.argmax(axis=1)
            score = np.clip(sums.max(axis=1) / np.maximum(many, 1), 0, 1)
            label = chances.argmax(axis=1)
            begin = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(chunk.owner, prepend=-1) != 0))
            sizes = np.diff(np.append(begin, len(label))).astype(np.int32)
            runs = pa.StructArray.from_arrays([names.take(pa.array(label[begin])), pa.array(sizes)], fields=list(_SPAN))
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(chunk.owner[begin], np.arange(chunk.texts + 1)).astype(np.int32)), runs
            )
        best = np.where(lettered, best, len(model.languages))
        yield [names.take(pa.array(best)), pa.array(np.where(lettered, score, 0.0)), spans]


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and spans of each document (doc_id, text).

    `spans` lists the stretches of words in one language, in order. `lang_pred` is the language
    with the highest chances over all words and `score` their mean; a null text or one
    without letters is UNKNOWN with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for columns in _labelled(shared.value, batch.column("text")):
                ids = batch.column("doc_id").slice(row, len(columns[0]))
                row += len(ids)
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "lang_pred", "score", "spans"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {ids}, {LABELS}")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents")
    found = label_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
