"""Lender-name jobs: resolve names from saved filer payloads, keep a name
cache, apply names to the lender dimension and label lenders for reports.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larkspur import schema
from larkspur.functions.filters import Filters
from larkspur.operators import lenders, metrics, warehouse
from larkspur.plans import tables
from larkspur.session import fresh_work_dir
from larkspur.sources import store


def enrich_lenders(
    spark: SparkSession,
    dim_lender: DataFrame,
    payloads: DataFrame,
    cache_path: str,
    *,
    years: Sequence[int] = schema.NAME_YEAR_PRIORITY,
    apply: bool = False,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Resolve names for the dimension's LEIs, write the name cache and
    return the one-row summary. With `apply`, the renamed dimension is
    published under `warehouse_root` as a new version (re-running gives
    the same dimension); otherwise nothing but the cache is written."""
    filers = lenders.read_filer_records(payloads)
    in_wh = lenders.filers_in_warehouse(filers, dim_lender)
    resolved = lenders.resolve_lender_names(dim_lender, in_wh, years)
    lenders.write_name_cache(resolved, cache_path)
    cached = lenders.read_name_cache(spark, cache_path)
    if apply:
        if warehouse_root is None:
            raise ValueError("applying names needs the warehouse root")
        version = store.new_version()
        store.write_version(lenders.apply_lender_names(dim_lender, cached), warehouse_root, "dim_lender", version)
        store.publish(spark, warehouse_root, version)
    return lenders.enrichment_summary(cached, in_wh)


def enrich_from_cache(spark: SparkSession, warehouse_root: str, cache_path: str) -> DataFrame:
    """Name the published lender dimension from a name cache saved by an
    earlier run, without filer payloads.

    Publishes the renamed dimension, keys unchanged, as a new version and
    returns what the cache says about each lender."""
    dim = store.read_current(spark, warehouse_root, "dim_lender")
    if dim is None:
        raise FileNotFoundError(f"no published lender dimension under {warehouse_root}")
    cached = lenders.read_name_cache(spark, cache_path)
    version = store.new_version()
    store.write_version(lenders.apply_lender_names(dim, cached), warehouse_root, "dim_lender", version)
    store.publish(spark, warehouse_root, version)
    return lenders.cached_names(dim, cached)


# --- jobs over a tables folder ------------------------------------------------

def staged_dim_lender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lender dimension of the valid records, written once: jobs that
    use it several times scan the records a single time for it."""
    dim = warehouse.dim_lender_build(tables.valid_lines(spark, tables_dir).select("lei", "source_file", "source_row"))
    return store.stored(dim, "lenders")


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "filer_payloads")


def read_filer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lenders.read_filer_records(_payloads(spark, tables_dir))


def filers_in_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lenders.filers_in_warehouse(read_filer_records(spark, tables_dir), staged_dim_lender(spark, tables_dir))


def _resolved(spark: SparkSession, tables_dir: str, dim: DataFrame) -> DataFrame:
    return lenders.resolve_lender_names(dim, lenders.filers_in_warehouse(read_filer_records(spark, tables_dir), dim))


def resolve_lender_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _resolved(spark, tables_dir, staged_dim_lender(spark, tables_dir))


def apply_lender_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named lender dimension, written once like the one it is made from."""
    dim = staged_dim_lender(spark, tables_dir)
    return store.stored(lenders.apply_lender_names(dim, _resolved(spark, tables_dir, dim)), "named-lenders")


def lender_name_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(fresh_work_dir(spark, "name-cache"), "lender_names")
    lenders.write_name_cache(resolve_lender_names(spark, tables_dir), path)
    return lenders.read_name_cache(spark, path)


def enrichment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = staged_dim_lender(spark, tables_dir)
    filers = lenders.filers_in_warehouse(read_filer_records(spark, tables_dir), dim)
    return lenders.enrichment_summary(lenders.resolve_lender_names(dim, filers), filers)


def enrich_lender_names(spark: SparkSession, tables_dir: str, apply: bool = False) -> DataFrame:
    work = fresh_work_dir(spark, "enrich")
    dim = staged_dim_lender(spark, tables_dir)
    root = None
    if apply:
        root = os.path.join(work, "warehouse")
        version = store.new_version()
        store.write_version(dim, root, "dim_lender", version)
        store.publish(spark, root, version)
        dim = store.read_current(spark, root, "dim_lender")
    return enrich_lenders(
        spark, dim, _payloads(spark, tables_dir), os.path.join(work, "lender_names"),
        apply=apply, warehouse_root=root,
    )


def lender_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lenders.lender_display(apply_lender_names(spark, tables_dir))


def lender_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.lender_volume(tables.lending_records(spark, tables_dir), apply_lender_names(spark, tables_dir))


def top_lenders(spark: SparkSession, tables_dir: str, filters: Filters | None = None, k: int = 8) -> DataFrame:
    named = apply_lender_names(spark, tables_dir)
    mart = metrics.lender_volume(tables.lending_records(spark, tables_dir), named)
    return lenders.top_lenders(mart, lenders.lender_display(named), filters, k)


def search_lenders(spark: SparkSession, tables_dir: str, q: str = "", k: int = 20) -> DataFrame:
    geo = metrics.geography_metrics(tables.lending_records(spark, tables_dir))
    return lenders.search_lenders(geo, apply_lender_names(spark, tables_dir), q, k)


def top_lender_scorecard(spark: SparkSession, tables_dir: str, filters: Filters | None = None) -> DataFrame:
    display = lenders.lender_display(apply_lender_names(spark, tables_dir))
    return lenders.top_lender_scorecard(tables.lending_records(spark, tables_dir), display, filters)
