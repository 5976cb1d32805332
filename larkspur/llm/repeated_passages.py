"""Find passages that repeat across or within documents, and keep the first.

Texts are cut into units: lines, and the sentences of each line, so that a passage
is recognised in the middle of a paragraph too. Units are compared by 128-bit
digests of their normalised text. Of equal units the one in the document with the
smallest doc_id stays, and of those the first. Neighbouring units that don't stay
form a span. Later copies of a whole line go whatever their length; other spans
below both LEAST_WORDS words and LEAST_CHARACTERS characters are left alone, since
short sentences repeat by chance. Characters count because Chinese, Japanese or Thai
has no spaces between words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.sources.store import stored
from larkspur.plans.tables import read_table

LEAST_WORDS = 20
LEAST_CHARACTERS = 100
#: A unit ends after a line break, after the space that follows a sentence's last mark, or
#: after full-width marks and the quotes and brackets they close, which no space follows.
_END = re.compile(r"\n|[.!?]\s|[。！？｡]+[」』”’）]*\n?")
_UNIT_SCHEMA = "doc_id long, unit int, start int, stop int, n_words int, n_characters int, high long, low long, again boolean"


def units(text: str) -> Iterator[tuple[int, int, int, list[str]]]:
    """Line, start, stop and lower-cased words of each unit that has words."""
    line = start = 0
    for stop in (*(m.end() for m in _END.finditer(text)), len(text)):
        words = text[start:stop].lower().split()
        if words:
            yield line, start, stop, words
        line += text[start:stop].endswith("\n")
        start = stop


def _digest(text: str) -> tuple[int, int]:
    digest = xxhash.xxh3_128_digest(text)
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def _unit_rows(text: str, least_words: int, least_characters: int) -> Iterator[tuple]:
    """Rows of a text's units, without doc_id.

    A unit of a line below both minimums has a second row, with the line's digest and no
    place. Longer lines need none, as the units of a copy are enough for a span.
    """
    seen, number = set(), 0
    for _, parts in groupby(units(text), key=lambda part: part[0]):
        parts = [(start, stop, len(words), " ".join(words)) for _, start, stop, words in parts]
        short = sum(n for _, _, n, _ in parts) < least_words and sum(len(unit) for *_, unit in parts) < least_characters
        whole = _digest("\n" + " ".join(unit for *_, unit in parts)) if short else None
        for start, stop, n_words, unit in parts:
            digest = _digest(unit)
            yield number, start, stop, n_words, len(unit), *digest, digest in seen
            if whole:
                yield number, None, None, None, None, *whole, whole in seen
            seen.add(digest)
            number += 1
        seen.add(whole)


def _cut(*least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                texts = zip(part.column("doc_id").to_pylist(), part.column("text"))
                rows = [(doc_id, *row) for doc_id, text in texts for row in _unit_rows(text.as_py() or "", *least)]
                kinds = [pa.int64(), *[pa.int32()] * 5, pa.int64(), pa.int64(), pa.bool_()]
                columns = zip(*rows) if rows else [[]] * len(kinds)
                names = [field.split()[0] for field in _UNIT_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return cut


def repeated_spans(docs: DataFrame, least_words: int = LEAST_WORDS, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Spans of text that repeat what an earlier place holds: whole lines, and passages that reach one of the minimums.

    Reads doc_id (a whole number) and text. Returns doc_id, start and stop (in
    characters of the original text), n_words, and kept_in, the ids of the documents that
    keep these units, in ascending order. Null and empty texts have no units. Rows that
    repeat a doc_id count as one document; texts without a doc_id take no part.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    found = stored(docs.mapInArrow(_cut(least_words, least_characters), _UNIT_SCHEMA), "text-units")
    first = found.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").drop("n"), "repeated-units")
    later = found.join(first, ["high", "low"]).where("again or doc_id != first_id")
    placed = F.col("start").isNotNull()
    later = later.groupBy("doc_id", "unit").agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in ("start", "stop", "n_words", "n_characters")),
        F.first(F.when(placed, F.col("first_id")), ignorenulls=True).alias("first_id"), F.max(~placed).alias("whole_line"),
    )
    run = F.col("unit") - F.row_number().over(Window.partitionBy("doc_id").orderBy("unit"))
    words, characters = (F.sum(c).over(Window.partitionBy("doc_id", "run")) for c in ("n_words", "n_characters"))
    long_enough = (words >= least_words) | (characters >= least_characters)
    going = later.withColumn("run", run).withColumn("long_enough", long_enough).where("whole_line or long_enough")
    return (
        going.withColumn("run", run).groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("n_words").alias("n_words"),
            F.array_sort(F.collect_set("first_id")).alias("kept_in"),
        )
        .drop("run")
    )


def without_repeats(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """`docs` with the given spans (doc_id, start, stop) cut out of their texts; all rows and columns stay."""
    cuts = spans.groupBy(F.col("doc_id").alias("cut_id")).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cuts"))
    before = F.transform("cuts", lambda cut, i: F.substring(
        "text", F.when(i == 0, 0).otherwise(F.col("cuts")[F.greatest(i - 1, F.lit(0))]["stop"]) + 1,
        cut["start"] - F.when(i == 0, 0).otherwise(F.col("cuts")[F.greatest(i - 1, F.lit(0))]["stop"]),
    ))
    rest = F.substring("text", F.element_at("cuts", -1)["stop"] + 1, F.length("text"))
    kept = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.concat(F.array_join(before, ""), rest))
    joined = docs.join(cuts, F.col("doc_id") == F.col("cut_id"), "left").withColumn("text", kept)
    return joined.select(*(f"`{c}`" for c in docs.columns))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeated span of the documents."""
    return repeated_spans(read_table(spark, tables_dir, "documents"))
