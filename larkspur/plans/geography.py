"""Geography jobs over a folder of register tables.

The geography and county marts are computed from the valid records and
the county reference from the gazetteer; callers choose a state, a
county, filters and the ranking metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.operators import geography, metrics
from larkspur.plans import tables
from larkspur.plans.reference_sql import with_valid
from larkspur.session import fresh_work_dir
from larkspur.sources import store
from larkspur.sources.reference_files import file_sha256, read_gazetteer_file

# Default selection for the county-level views: a state and one of its
# counties.
DEFAULT_STATE = "CA"
DEFAULT_COUNTY = "06037"


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.geography_metrics(tables.lending_records(spark, tables_dir))


def _county_ref(spark: SparkSession, tables_dir: str, vintage: str = "2024") -> DataFrame:
    return geography.county_reference(tables.read_table(spark, tables_dir, "county_gazetteer"), vintage=vintage)


def county_reference(spark: SparkSession, tables_dir: str, vintage: str = "2024") -> DataFrame:
    """Verify the gazetteer table, publish the reference with a checksum of
    its rows under a fresh working folder and return the published rows."""
    gazetteer = tables.read_table(spark, tables_dir, "county_gazetteer")
    checksum = geography.gazetteer_checksum(gazetteer).first()["sha256"]
    root = fresh_work_dir(spark, "county-reference")
    publish_county_reference(spark, gazetteer, checksum, root, vintage)
    return store.read_current(spark, root, "ref_county")


def publish_county_reference(
    spark: SparkSession, gazetteer: DataFrame, checksum: str, root: str, vintage: str = "2024"
) -> str:
    """Verify and publish the county reference with the source's checksum
    recorded next to it; returns the published version."""
    ref = geography.county_reference(gazetteer, vintage=vintage)
    version = store.new_version()
    store.write_version(ref, root, "ref_county", version)
    store.write_version(
        spark.createDataFrame([(checksum, vintage)], "source_sha256 string, vintage string"),
        root, "ref_county_source", version,
    )
    store.publish(spark, root, version)
    return version


def load_county_reference_file(spark: SparkSession, path: str, root: str, vintage: str = "2024") -> str:
    """Read a pipe-delimited gazetteer file, verify it and publish it with
    the file's SHA-256."""
    return publish_county_reference(
        spark, read_gazetteer_file(spark, path), file_sha256(spark, path), root, vintage
    )


def county_comparison(
    spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE, year: int | None = None,
    lei: str | None = None,
) -> DataFrame:
    return geography.county_comparison(
        _mart(spark, tables_dir), _county_ref(spark, tables_dir), state, year, lei
    )


def state_comparison(spark: SparkSession, tables_dir: str, year: int | None = None, lei: str | None = None) -> DataFrame:
    return geography.state_comparison(_mart(spark, tables_dir), year, lei)


def scope_metrics(
    spark: SparkSession, tables_dir: str, state: str | None = None, county: str | None = None,
    year: int | None = None, lei: str | None = None,
) -> DataFrame:
    return geography.scope_metrics(
        _mart(spark, tables_dir), _county_ref(spark, tables_dir), state, county, year, lei
    )


def _markets(spark: SparkSession, tables_dir: str, state: str | None) -> DataFrame:
    if state is None:
        return state_comparison(spark, tables_dir)
    return county_comparison(spark, tables_dir, state)


def rank_markets(spark: SparkSession, tables_dir: str, state: str | None = None, metric: str = "volume") -> DataFrame:
    return geography.rank_markets(_markets(spark, tables_dir, state), metric)


def metric_quintiles(spark: SparkSession, tables_dir: str, state: str | None = None, metric: str = "volume") -> DataFrame:
    return geography.metric_quintiles(_markets(spark, tables_dir, state), metric)


def market_observations(spark: SparkSession, tables_dir: str, state: str | None = None, metric: str = "volume") -> DataFrame:
    return geography.market_observations(_markets(spark, tables_dir, state), metric)


def selection_observations(
    spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE, county: str = DEFAULT_COUNTY,
    metric: str = "volume",
) -> DataFrame:
    rows = county_comparison(spark, tables_dir, state)
    scope = scope_metrics(spark, tables_dir, state=state, county=county)
    return geography.selection_observations(rows, scope, county, metric)


def top_counties(
    spark: SparkSession, tables_dir: str, year: int | None = None, state: str | None = None,
    purpose: str | None = None, k: int = 8,
) -> DataFrame:
    mart = metrics.county_volume(tables.lending_records(spark, tables_dir))
    return geography.top_counties(mart, year, state, purpose, k)


TOP_COUNTIES_SQL = with_valid("""
, per AS (SELECT state, county, count(*) FILTER (WHERE action_taken <> 6) AS volume
          FROM valid GROUP BY state, county HAVING count(*) FILTER (WHERE action_taken <> 6) > 0)
SELECT (row_number() OVER (ORDER BY volume DESC, state, county))::INTEGER AS position, state, county,
  CASE WHEN upper(county) = 'UNKNOWN' THEN 'Unknown county' ELSE state || ' · ' || county END AS label, volume
FROM per ORDER BY volume DESC, state, county LIMIT 8
""")

STATE_COMPARISON_SQL = with_valid("""
, s AS (SELECT * FROM (VALUES ('CA', '06', 'California'), ('FL', '12', 'Florida'), ('IL', '17', 'Illinois'),
                              ('NY', '36', 'New York'), ('TX', '48', 'Texas')) t(state, code, name))
, per AS (SELECT state, count(*) AS records, count(*) FILTER (WHERE action_taken <> 6) AS volume,
            count(*) FILTER (WHERE action_taken IN (1, 2, 3)) AS decisions,
            count(*) FILTER (WHERE action_taken = 1) AS originations,
            count(*) FILTER (WHERE action_taken = 3) AS denials
          FROM valid GROUP BY state)
SELECT (row_number() OVER (ORDER BY volume DESC, s.code))::INTEGER AS position, s.code, per.state, s.name,
  records, volume, decisions, originations, denials,
  originations::DOUBLE / nullif(decisions, 0) AS origination_rate, denials::DOUBLE / nullif(decisions, 0) AS denial_rate
FROM per JOIN s ON s.state = per.state WHERE volume > 0
""")
