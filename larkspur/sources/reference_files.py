"""Readers for the reference files that sit beside the register: the
census county gazetteer (pipe-delimited) and the legacy code lookups
(one small CSV per coded column)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import strip

GAZETTEER_COLUMNS = ("usps", "geoid", "name", "intptlat", "intptlong")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_gazetteer_file(spark: SparkSession, path: str) -> DataFrame:
    """The gazetteer's five columns as text; header names are matched after
    trimming, lower-casing and dropping a byte-order mark. Missing columns
    fail the read."""
    raw = spark.read.option("header", True).option("sep", "|").option("encoding", "UTF-8").csv(path)
    names = {c.replace("﻿", "").strip().lower(): c for c in raw.columns}
    missing = [c for c in GAZETTEER_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"gazetteer lacks columns {missing}")
    return raw.select(*[F.col(f"`{names[c]}`").alias(c) for c in GAZETTEER_COLUMNS])


def file_sha256(spark: SparkSession, path: str) -> str:
    """SHA-256 of a file's bytes, computed by an executor."""
    return spark.read.format("binaryFile").load(path).select(F.sha2("content", 256)).first()[0]


def read_lookup_file(spark: SparkSession, path: str, lookup_name: str) -> DataFrame:
    """(lookup_name, code, description) of one lookup CSV, trimmed.

    Uses the `code` and `description` columns, else the first two columns;
    a missing or unreadable file is an empty lookup.
    """
    empty = spark.createDataFrame([], "lookup_name string, code string, description string")
    if not _exists(spark, path):
        return empty
    try:
        raw = spark.read.option("header", True).csv(path)
        cols = {c.strip().lower(): c for c in raw.columns}
    except Exception:
        return empty
    if "code" in cols and "description" in cols:
        code, desc = cols["code"], cols["description"]
    elif len(raw.columns) >= 2:
        code, desc = raw.columns[0], raw.columns[1]
    else:
        return empty
    return raw.select(
        F.lit(lookup_name).alias("lookup_name"), strip(F.col(f"`{code}`")).alias("code"),
        strip(F.col(f"`{desc}`")).alias("description"),
    )
