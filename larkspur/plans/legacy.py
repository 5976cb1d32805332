"""The older strict ingest and its building blocks over a tables folder.

Strict ingest reads every file's lines as they are (nothing nulled at
read), normalises names with collapsing, types columns by name, decodes
coded fields and applies the nineteen strict rules. Valid and invalid rows
are written in one pass, partitioned by the outcome.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators import legacy
from larkspur.operators.columns import column_name_report, normalize_columns
from larkspur.plans import tables
from larkspur.session import fresh_work_dir

COUNT_SCHEMA = T.StructType([
    T.StructField("total_rows", T.LongType()),
    T.StructField("valid_rows", T.LongType()),
    T.StructField("invalid_rows", T.LongType()),
    T.StructField("rejection_rate", T.DoubleType()),
])


def strict_records(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Lines normalised, typed by name, decoded and tagged by the strict rules."""
    typed = legacy.coerce_by_name(normalize_columns(lines, collapse=True))
    return legacy.tag_strict(legacy.decode_codes(typed, lookups))


def strict_ingest_to(spark: SparkSession, lines: DataFrame, lookups: DataFrame, output_dir: str) -> DataFrame:
    """Write valid and invalid strict records under `output_dir`
    (`is_valid=true` / `is_valid=false`) and return the counts row."""
    path = os.path.join(output_dir, "strict_records")
    strict_records(lines, lookups).write.mode("errorifexists").partitionBy("is_valid").parquet(path)
    written = spark.read.parquet(path)
    counts = written.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
    )
    return counts.select(
        "total_rows", "valid_rows", "invalid_rows",
        F.coalesce(100.0 * F.try_divide(F.col("invalid_rows").cast("double"), F.col("total_rows").cast("double")),
                   F.lit(0.0)).alias("rejection_rate"),
    )


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "loan_applications")


def _lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "code_lookups")


def strict_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_work_dir(spark, "strict-ingest")
    return strict_ingest_to(spark, _lines(spark, tables_dir), _lookups(spark, tables_dir), out)


def normalize_column_names(spark: SparkSession, tables_dir: str, collapse: bool = False) -> DataFrame:
    return column_name_report(spark, _lines(spark, tables_dir).columns, collapse)


def read_lookup_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.read_lookup_tables(_lookups(spark, tables_dir))


def lookup_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.lookup_violations(_lookups(spark, tables_dir))


def coerce_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.coerce_by_name(normalize_columns(_lines(spark, tables_dir), collapse=True))


def decode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.decode_codes(coerce_by_name(spark, tables_dir), _lookups(spark, tables_dir))


def tag_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.tag_strict(coerce_by_name(spark, tables_dir)).select(
        "source_file", "source_row", "failed", "is_valid"
    )
