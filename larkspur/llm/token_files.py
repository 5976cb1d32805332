"""Token ids of documents as ORC files in a given order.

Each row holds one document's ids as an integer array, which ORC stores
run-length encoded. Files are cut into stripes that tasks read in parallel;
row indexes and a Bloom filter on doc_id let a lookup skip the stripes and row
groups that can't hold a document. The files also say where each document's
ids lie in the whole sequence.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.vocabulary import text_slices
from larkspur.plans.tables import read_table
from larkspur.session import fresh_work_dir

#: Ends each document's ids.
END_ID = 0
#: Texts that are encoded together.
SLICE_BYTES = 6_000_000
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 * 2**20),
    "compression": "zstd",
}
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def default_vocabulary() -> str:
    """Text of the byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    Such a tokenizer never joins a letter to a sign that follows it, nor a space that
    stands between two other characters to what comes before it, so a text may be cut
    there and its pieces' ids put together. Ids of short pieces are remembered; beyond MOST of
    them, only those that the texts at hand use again.
    """

    MOST, LONGEST, JOINED = 800_000, 40, 1_000
    _CUT = "\x01"
    #: A space at either end or beside other white space.
    _CROWDED = r"^ | $| [\s\pZ\pC]|[\s\pZ\pC] "

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        added = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = "|".join([self._CUT, *added])  # texts with one of these aren't cut
        self._line = self._ids(["\n"])[0]
        self._known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """The pieces of each text."""
        whole = pc.match_substring_regex(texts, self._whole)
        own = texts.filter(pc.invert(whole))
        cut = pc.replace_substring(own, " ", f"{self._CUT} ")
        if pc.any(crowded := pc.match_substring_regex(own, self._CROWDED)).as_py():
            cut = pc.if_else(crowded, pc.replace_substring_regex(own, r"([^\s\pZ\pC])( [^\s\pZ\pC])", rf"\1{self._CUT}\2"), cut)
        cut = pc.replace_substring_regex(cut, r"(\pL)([^\s\pZ\pC\pL\pM\pN])", rf"\1{self._CUT}\2")
        uncut = texts.filter(whole)
        single = pa.ListArray.from_arrays(pa.array(np.arange(len(uncut) + 1, dtype=np.int32)), uncut)
        order = np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([pc.split_pattern(cut, self._CUT), single]).take(pa.array(np.argsort(order)))

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces. Those without inner space go through the tokenizer as lines of one text."""
        plain = pc.match_substring_regex(pieces, r"^ ?[\p{L}\p{M}\p{N}\p{P}\p{S}]+$")
        for own in batched(pieces.filter(plain).to_pylist(), self.JOINED):
            ids = np.frombuffer(self._ids(["\n".join(own)])[0], dtype=np.uint32)
            ends = np.flatnonzero(ids == np.frombuffer(self._line, dtype=np.uint32)[0])
            if len(self._line) == 4 and len(ends) == len(own) - 1:
                edges = zip([0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)])
                data = ids.tobytes()
                self._known.update((piece, data[4 * a : 4 * b]) for piece, (a, b) in zip(own, edges))
            else:
                self._known.update(zip(own, self._ids(list(own))))
        others = pieces.filter(pc.invert(plain)).to_pylist()
        self._known.update(zip(others, self._ids(others)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        lists = self._pieces(texts)
        pieces = lists.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self._known) > self.MOST:
            self._known = {piece: self._known[piece] for piece in distinct if piece in self._known}
        self._learn(pa.array([piece for piece in distinct if piece not in self._known], texts.type))
        found = [self._known[piece] for piece in distinct]
        for piece in distinct:
            if len(piece) > self.LONGEST:
                del self._known[piece]
        codes, sizes = pieces.indices.to_numpy(), np.array([len(x) // 4 for x in found], dtype=np.int64)
        ids, first = np.frombuffer(b"".join(found), dtype="<i4"), np.cumsum(sizes) - sizes
        own = sizes[codes]
        ends = np.append(0, np.cumsum(own))
        out = ids[np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], own)]
        return out, np.diff(ends[np.append(0, np.cumsum(lists.value_lengths().to_numpy()))])


@cache
def _own_encoder(vocabulary: str) -> PieceEncoder:
    """This process's encoder: later tasks of a worker start with the pieces of earlier ones."""
    return PieceEncoder(vocabulary)


def _encoder(vocabulary, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _own_encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, texts in text_slices(batch.column("text").fill_null(""), SLICE_BYTES):
                ids, counts = encoder.encode(texts)
                pa.default_memory_pool().release_unused()  # a slice's pieces take many times its size
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(texts)),
                        pa.array(np.full(len(texts), part, dtype=np.int32)),
                        pa.array(start + ends - counts),
                        pa.array(counts),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids)),
                    ],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    return encode


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID, order: Sequence[str] = ("doc_id",)
) -> None:
    """Encode (doc_id, text) and write the ids under `path` in ascending order of the `order` columns.

    A null or empty text has just the end id. Nulls come first; rows that repeat a
    doc_id are all written, by default next to each other. Other columns are ignored.
    `vocabulary` is the text of a byte-level BPE tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or default_vocabulary())
    places = [F.col(c).alias(f"order_{i}") for i, c in enumerate(order)]
    names = [f"order_{i}" for i in range(len(places))]
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *places)
        .repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
    )
    ordered.mapInArrow(_encoder(shared, end_id), FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), n_tokens and ids."""
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    before = Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        files.groupBy(F.col("part").alias("of_part")).agg(F.sum("n_tokens").alias("total"))
        .select("of_part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_offset"))
    )
    # One short row for each written part, so it fits every task however large the files are.
    return files.join(F.broadcast(parts), files["part"] == parts["of_part"]).select(
        "doc_id", (F.col("part_offset") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].astype("<i4", copy=False)) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_index(files: DataFrame) -> DataFrame:
    """Place, length and CRC-32 (of the ids as little-endian 32-bit integers) of each document's ids."""
    return files.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids and index them as read back from the files."""
    path = fresh_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return token_index(read_token_files(spark, path))
