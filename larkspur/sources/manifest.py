"""The landing-folder manifest: which files are register files, and for
which year and state.

A conventional name is `hmda_<year>_<state>.csv` (state letters in either
case) or `hmda_<year>_multi_state.csv`; every other file is ignored. A
large file may arrive in parts, as a folder of that name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur import schema

STATE_FILE = r"^hmda_([0-9]{4})_([A-Za-z]{2})\.csv$"
MULTI_STATE_FILE = r"(?i)^hmda_([0-9]{4})_multi_state\.csv$"


def file_name_of(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_state_file(name: Column) -> Column:
    return name.rlike(STATE_FILE)


def is_multi_state_file(name: Column) -> Column:
    return name.rlike(MULTI_STATE_FILE)


def conventional_file_name(name: Column) -> Column:
    return is_state_file(name) | is_multi_state_file(name)


def file_year_of(name: Column) -> Column:
    return (
        F.when(is_state_file(name), F.regexp_extract(name, STATE_FILE, 1))
        .when(is_multi_state_file(name), F.regexp_extract(name, MULTI_STATE_FILE, 1))
        .cast("bigint")
    )


def file_state_of(name: Column) -> Column:
    """Upper-cased state of a state file; NULL for multi-state files."""
    return F.when(is_state_file(name), F.upper(F.regexp_extract(name, STATE_FILE, 2)))


def source_manifest(listing: DataFrame, keep_size: bool = False) -> DataFrame:
    """One row per conventionally named file of a listing (path, ...)."""
    name = file_name_of(F.col("path"))
    extra = [F.col("size_bytes")] if keep_size else []
    return listing.select(
        F.col("path"),
        name.alias("file_name"),
        file_year_of(name).alias("year"),
        file_state_of(name).alias("state"),
        is_multi_state_file(name).alias("is_multi_state"),
        *extra,
    ).filter(conventional_file_name(F.col("file_name")))


def manifest_violations(
    manifest: DataFrame,
    years: Sequence[int] = schema.SCOPE_YEARS,
    states: Sequence[str] = schema.SCOPE_STATES,
) -> DataFrame:
    """Scope problems that must stop an ingest run; empty on clean input.

    `manifest` is `source_manifest(..., keep_size=True)`.
    """
    m = manifest
    out_cols = ["violation", "file_name", "year", "state"]
    spark = m.sparkSession
    no_files = spark.range(1).crossJoin(m.agg(F.count(F.lit(1)).alias("n"))).filter("n = 0").select(
        F.lit("no_files").alias("violation"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("year"), F.lit(None).cast("string").alias("state"),
    )
    bad_year = m.filter(~F.col("year").isin(*years)).select(
        F.lit("unsupported_year").alias("violation"), "file_name", "year", "state"
    )
    bad_state = m.filter(~F.col("is_multi_state") & ~F.col("state").isin(*states)).select(
        F.lit("unsupported_state").alias("violation"), "file_name", "year", "state"
    )
    kinds = m.groupBy("year").agg(F.count_distinct("is_multi_state").alias("kinds"))
    ambiguous = m.join(kinds.filter("kinds > 1"), "year", "left_semi").select(
        F.lit("ambiguous_year").alias("violation"), "file_name", "year", "state"
    )
    empty = m.filter(F.col("size_bytes") == 0).select(
        F.lit("empty_file").alias("violation"), "file_name", "year", "state"
    )
    return (
        no_files.unionByName(bad_year).unionByName(bad_state).unionByName(ambiguous)
        .unionByName(empty).select(*out_cols)
    )


LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """List the files of a landing folder (path, size_bytes, modified_at).

    A folder named like a CSV file is a file in parts, with their total size.

    The Hadoop file system API lists zero-byte files too, which the
    `binaryFile` source skips. Only the listing, never file contents,
    passes through the Spark driver.
    """
    import datetime as dt

    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for st in fs.listStatus(hpath):
        in_parts = st.isDirectory() and st.getPath().getName().lower().endswith(".csv")
        if st.isFile() or in_parts:
            rows.append((
                st.getPath().toString(),
                int(fs.getContentSummary(st.getPath()).getLength() if in_parts else st.getLen()),
                dt.datetime.fromtimestamp(st.getModificationTime() / 1000.0),
            ))
    return spark.createDataFrame(rows, LISTING_SCHEMA)
