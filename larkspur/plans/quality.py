"""Profiling jobs over the raw register lines of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur import schema
from larkspur.operators import profile
from larkspur.plans import tables


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.read_table(spark, tables_dir, "loan_applications")
    return profile.profile_columns(lines, schema.NULL_TOKENS)


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.key_uniqueness(tables.raw_lines(spark, tables_dir))


def top_values(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return profile.top_values(tables.raw_lines(spark, tables_dir), k=k)


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.infer_column_types(tables.read_table(spark, tables_dir, "loan_applications"))
