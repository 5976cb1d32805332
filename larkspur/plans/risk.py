"""Risk and fair-lending jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.operators import approval, metrics, risk
from larkspur.plans import tables


def denial_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.denial_reasons(tables.lending_records(spark, tables_dir))


def denial_disparity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.denial_disparity(metrics.labelled_view(tables.lending_records(spark, tables_dir)))


def portfolio_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.portfolio_risk(tables.lending_records(spark, tables_dir))


def approval_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each credit decision of the latest year was an origination."""
    return approval.approval_probabilities(tables.lending_records(spark, tables_dir))
