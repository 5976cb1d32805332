"""Loading the register's tables from a folder of Parquet files.

`tables_dir` holds one `<name>.parquet` per table. The derived frames here
(raw, typed, tagged, valid) are lazy plans; Catalyst prunes them to the
columns each job reads and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from larkspur.operators import ingest
from larkspur.sources.raw import read_raw_records


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register lines as text with missing-value markers turned into NULL."""
    return read_raw_records(read_table(spark, tables_dir, "loan_applications"))


def typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.clean_records(raw_lines(spark, tables_dir))


def tagged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.tag_rejections(typed_lines(spark, tables_dir))


def valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records of conventionally named files."""
    return ingest.valid_records(ingest.from_conventional_files(tagged_lines(spark, tables_dir)))


def lending_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with the metric vocabulary (year, state, purpose, county)."""
    return ingest.lending_view(valid_lines(spark, tables_dir))
