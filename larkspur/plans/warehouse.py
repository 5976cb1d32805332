"""Warehouse jobs: stage clean records, extend the dimensions, rebuild the
fact, run the thirteen checks and publish everything together.

`build_warehouse` writes each table once as a new version and reads it
back, so later steps never recompute earlier ones (and the written tables
cut the lineage). Only when all thirteen checks pass is the version
published; until then the previous staging, dimensions and fact stay the
current ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur import schema
from larkspur.functions import measures as M
from larkspur.operators import metrics, warehouse
from larkspur.operators.ingest import lending_view
from larkspur.plans import tables
from larkspur.session import fresh_work_dir
from larkspur.sources import store

CHECK_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("actual_count", T.LongType()),
    T.StructField("expected_count", T.LongType()),
    T.StructField("status", T.StringType()),
])


@dataclass
class Load:
    """A load that passed all checks and is about to be published."""

    version: str
    staging: DataFrame  # all staged records
    added: DataFrame  # those that this load staged
    replaced: DataFrame | None  # source_file of `added`, whose earlier records are gone; None when all are
    dims: dict[str, DataFrame]


Follower = Callable[[Load], None]


class SchemaViolation(ValueError):
    """Raised when the clean input lacks staging columns."""


def missing_staging_columns(df: DataFrame) -> list[str]:
    required = ["source_file", "source_row", *schema.STAGED_SOURCE_COLUMNS]
    return [c for c in required if c not in df.columns]


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact back with its partition column typed as written."""
    df = spark.read.parquet(path)
    return df.withColumn("application_year", F.col("application_year").cast("bigint")).select(
        *warehouse.FACT_COLUMNS
    )


def build_warehouse_from(
    spark: SparkSession,
    clean: DataFrame,
    root: str,
    loaded_at: dt.datetime | None = None,
    follow: Follower | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Load `clean` records into the warehouse under `root`; returns the
    thirteen check rows. Raises (publishing nothing) when a column is
    missing, a lookup fails or a check fails. `follow` writes what is to be
    published with the load; `lines` are those that `clean` was parsed from, if
    it isn't stored (see `stage_records`)."""
    missing = missing_staging_columns(clean)
    if missing:
        raise SchemaViolation(f"clean input lacks staging columns: {missing}")
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = store.new_version()

    staged = warehouse.stage_records(clean, loaded_at, lines)
    staging_path = store.write_version(staged, root, "staging", version)
    staging = spark.read.parquet(staging_path)
    if staging.isEmpty():
        raise SchemaViolation("clean input is empty")

    dims = _extended_dimensions(spark, staging, root, version)
    load = Load(version, staging, staging, None, dims)
    return _publish_fact(spark, warehouse.build_fact(staging, dims), load, root, follow)


def _extended_dimensions(spark: SparkSession, staged: DataFrame, root: str, version: str) -> dict[str, DataFrame]:
    """The published dimensions with the unseen members of staged rows, written."""
    dims: dict[str, DataFrame] = {}
    for name in warehouse.DIMENSION_NAMES:
        existing = store.read_current(spark, root, name)
        built = warehouse.BUILDERS[name](staged, existing)
        path = store.write_version(built, root, name, version)
        dims[name] = spark.read.parquet(path)
    return dims


def _publish_fact(spark: SparkSession, fact: DataFrame, load: Load, root: str, follow: Follower | None) -> DataFrame:
    """Write the fact, run the thirteen checks and publish; returns their rows."""
    path = store.write_version(fact, root, "fact", load.version, partition_by=["application_year"])
    rows = warehouse.require_all_pass(warehouse.warehouse_checks(load.staging, read_fact(spark, path), load.dims))
    if follow:
        follow(load)
    store.publish(spark, root, load.version)
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def load_increment(
    spark: SparkSession, delivery: DataFrame, root: str, loaded_at: dt.datetime | None = None, follow: Follower | None = None
) -> DataFrame:
    """Bring the published warehouse up to date with delivered clean records.

    Files are compared with what is loaded of them. New ones are added,
    changed ones replace all their earlier rows, equal ones and files that the
    delivery lacks stay as they are. Dimensions only gain members, so keys
    survive. Nothing is published when nothing changed or a check fails.
    `follow` writes what is to be published with the load.

    Returns one row per delivered file: status ('new', 'changed' or
    'unchanged'), loaded_rows, fact_rows and originations."""
    missing = missing_staging_columns(delivery)
    if missing:
        raise SchemaViolation(f"clean input lacks staging columns: {missing}")
    staging, fact, _ = published(spark, root)
    files = store.stored(warehouse.compare_files(delivery, staging), "delivered-files")
    news = files.filter("status != 'unchanged'").select("source_file")
    if not news.isEmpty():
        version = store.new_version()
        loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        last = staging.agg(F.max("stg_row_id")).first()[0]
        added = warehouse.stage_records(delivery.join(news, "source_file", "left_semi"), loaded_at)
        added = store.stored(added.withColumn("stg_row_id", F.col("stg_row_id") + F.lit(last + 1)), "added-records")
        replaced = staging.join(news, "source_file", "left_semi").select(F.col("stg_row_id").alias("source_row_id"))
        kept = staging.join(news, "source_file", "left_anti").select(*staging.columns)
        dims = _extended_dimensions(spark, added, root, version)
        whole = spark.read.parquet(store.write_version(kept.unionByName(added), root, "staging", version))
        updated = fact.join(replaced, "source_row_id", "left_anti").unionByName(warehouse.build_fact(added, dims))
        _publish_fact(spark, updated, Load(version, whole, added, news, dims), root, follow)
    staging, fact, dims = published(spark, root)
    loaded = (
        fact.select("source_row_id", "action_key")
        .join(staging.select(F.col("stg_row_id").alias("source_row_id"), "source_file"), "source_row_id")
        .join(dims["dim_action_taken"], "action_key")
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("fact_rows"), M.originations())
    )
    return files.join(loaded, "source_file").select(
        "source_file", "status",
        F.when(F.col("status") == "unchanged", F.lit(0)).otherwise(F.col("records")).cast("bigint").alias("loaded_rows"),
        "fact_rows", "originations",
    )


def published(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """The published staging, fact and dimensions under `root`."""
    paths = {t: store.current_path(spark, root, t) for t in ("staging", "fact", *warehouse.DIMENSION_NAMES)}
    absent = [t for t, p in paths.items() if p is None]
    if absent:
        raise FileNotFoundError(f"no published {absent} under {root}")
    staging = spark.read.parquet(paths["staging"])
    fact = read_fact(spark, paths["fact"])
    dims = {n: spark.read.parquet(paths[n]) for n in warehouse.DIMENSION_NAMES}
    return staging, fact, dims


def validate_published(spark: SparkSession, root: str) -> DataFrame:
    """Run the thirteen checks over the published tables without reloading;
    raises unless all pass."""
    staging, fact, dims = published(spark, root)
    rows = warehouse.require_all_pass(warehouse.warehouse_checks(staging, fact, dims))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def star(fact: DataFrame, dims: dict[str, DataFrame], need: tuple[str, ...] = ("lender", "geography", "loan", "action")) -> DataFrame:
    """The fact joined to the dimensions a query needs, in the metric
    vocabulary (year, state, county, purpose, lei, action_taken, amount,
    income). Spark broadcasts the dimensions whose files are small."""
    from larkspur.functions.text import strip

    s = fact.withColumn("year", F.col("application_year"))
    if "lender" in need:
        s = s.join(dims["dim_lender"].select("lender_key", "lei", "lender_name"), "lender_key")
    if "geography" in need:
        s = s.join(dims["dim_geography"].select("geo_key", "state", "county", "tract"), "geo_key")
    if "loan" in need:
        loan = dims["dim_loan"].select("loan_key", strip("loan_purpose").alias("purpose"))
        s = s.join(loan, "loan_key")
    if "action" in need:
        s = s.join(dims["dim_action_taken"].select("action_key", "action_taken"), "action_key")
    return s


# --- jobs over a tables folder ----------------------------------------------------

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.stage_records(
        tables.valid_lines(spark, tables_dir), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        tables.read_table(spark, tables_dir, "loan_applications"),
    )


def stage_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir)


def canonical_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.canonical_geography(_staged(spark, tables_dir))


def dim_lender_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_lender_build(_staged(spark, tables_dir))


def dim_geography_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_geography_build(_staged(spark, tables_dir))


def dim_loan_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_loan_build(_staged(spark, tables_dir))


def dim_applicant_profile_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_applicant_profile_build(_staged(spark, tables_dir))


def dim_action_taken_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_action_taken_build(_staged(spark, tables_dir))


def field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.field_quality(_staged(spark, tables_dir))


def geographic_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir)
    return metrics.geographic_analysis(lending_view(staged), warehouse.dim_geography_build(staged))


def _built(spark: SparkSession, tables_dir: str) -> str:
    root = fresh_work_dir(spark, "warehouse")
    load_table(spark, tables_dir, root)
    return root


def load_table(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Load the valid records of a tables folder into the warehouse under `root`."""
    lines = tables.read_table(spark, tables_dir, "loan_applications")
    return build_warehouse_from(spark, tables.valid_lines(spark, tables_dir), root, lines=lines)


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, fresh_work_dir(spark, "warehouse"))


def validate_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_published(spark, _built(spark, tables_dir))


def build_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, fact, _ = published(spark, _built(spark, tables_dir))
    return fact


def fact_row_variance(spark: SparkSession, tables_dir: str, expected: int = 0) -> DataFrame:
    _, fact, _ = published(spark, _built(spark, tables_dir))
    return warehouse.fact_row_variance(fact, expected)


def occupancy_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging, fact, _ = published(spark, _built(spark, tables_dir))
    return warehouse.occupancy_mix(fact, staging)


def load_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, fact, _ = published(spark, _built(spark, tables_dir))
    return warehouse.load_calendar(fact)
