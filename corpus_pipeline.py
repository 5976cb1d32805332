"""Prepare a text corpus for language-model training, from raw documents to token files.

Each stage takes the documents that the one before kept, and is written before the
next one starts. `python corpus_pipeline.py TABLES_FOLDER` runs all stages over the
folder's `documents`, with its `labels` and `benchmark`.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from larkspur.llm.decontamination import without_benchmark
from larkspur.llm.mixing import mixed_documents
from larkspur.llm.near_duplicates import without_near_duplicates
from larkspur.sources.store import stored
from larkspur.llm.token_files import read_token_files, token_index, write_token_files
from larkspur.llm.toxicity import without_toxic
from larkspur.plans.tables import read_table
from larkspur.session import build_session, fresh_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that labelled examples call more likely toxic go."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents appear as often as their source's share of the mix asks, up to twice."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' token ids in the order of the mix; return where each document's ids lie in the files.

    The mix is stored in its order: by the names of its files, and by row within each.
    """
    path = fresh_work_dir(spark, "corpus-tokens")
    write_token_files(docs, path, order=("_metadata.file_name", "_metadata.row_index"))
    return token_index(read_token_files(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; returns what the last one returns.

    Null and empty texts pass the filters and end as documents with just an end id; rows that
    repeat a text count as near-duplicates, of which one stays.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
