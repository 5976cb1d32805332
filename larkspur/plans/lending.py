"""Lending metric jobs over a folder of register tables.

Each job takes (spark, tables_dir) and returns a DataFrame; parameters
have report defaults and can be passed by keyword. The `*_SQL` constants
are DuckDB reference queries over the raw tables stating the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.filters import Filters
from larkspur.functions.labels import ALLOWED_RACE_LABELS
from larkspur.operators import ingest, lenders, metrics
from larkspur.plans import tables
from larkspur import schema
from larkspur.plans.reference_sql import double_sql, int_sql, strip_sql, with_valid


# --- record-level stages ---------------------------------------------------

def read_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_lines(spark, tables_dir)


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.typed_lines(spark, tables_dir)


def tag_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.tagged_lines(spark, tables_dir).select("source_file", "source_row", "rejection_reason")


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.valid_lines(spark, tables_dir)


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.rejected_records(ingest.from_conventional_files(tables.tagged_lines(spark, tables_dir)))


def source_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.source_mismatches(tables.typed_lines(spark, tables_dir))


def missing_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.missing_states(tables.typed_lines(spark, tables_dir))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_reconciliation(tables.tagged_lines(spark, tables_dir))


# --- headline metrics --------------------------------------------------------

def executive_kpis(spark: SparkSession, tables_dir: str, filters: Filters | None = None) -> DataFrame:
    return metrics.executive_kpis(tables.lending_records(spark, tables_dir), filters)


EXECUTIVE_KPIS_SQL = with_valid("""
SELECT year, state, count(*) AS records,
  count(*) FILTER (WHERE action_taken <> 6) AS volume,
  count(*) FILTER (WHERE action_taken IN (1, 2, 3)) AS decisions,
  count(*) FILTER (WHERE action_taken = 1) AS originations,
  count(*) FILTER (WHERE action_taken = 3) AS denials,
  (count(*) FILTER (WHERE action_taken = 1))::DOUBLE
    / nullif(count(*) FILTER (WHERE action_taken IN (1, 2, 3)), 0) AS origination_rate,
  (count(*) FILTER (WHERE action_taken = 3))::DOUBLE
    / nullif(count(*) FILTER (WHERE action_taken IN (1, 2, 3)), 0) AS denial_rate,
  avg(loan_amount) FILTER (WHERE action_taken = 1) AS avg_originated_amount,
  median(income) AS median_income
FROM valid GROUP BY year, state
""")


def outcome_counts(spark: SparkSession, tables_dir: str, filters: Filters | None = None) -> DataFrame:
    return metrics.outcome_counts(tables.lending_records(spark, tables_dir), filters)


OUTCOME_COUNTS_SQL = with_valid("""
, ys AS (SELECT year, state, count(*) AS n FROM valid GROUP BY year, state)
, codes AS (SELECT * FROM (VALUES (1, 'Originated'), (2, 'Approved not accepted'), (3, 'Denied'),
    (4, 'Withdrawn'), (5, 'Incomplete'), (6, 'Purchased'), (7, 'Preapproval denied'),
    (8, 'Preapproval approved not accepted')) t(action_taken, action_label))
SELECT ys.year, ys.state, codes.action_taken::BIGINT AS action_taken, codes.action_label,
  count(v.action_taken) AS records, count(v.action_taken)::DOUBLE / ys.n AS share_of_records
FROM ys CROSS JOIN codes
LEFT JOIN valid v ON v.year = ys.year AND v.state IS NOT DISTINCT FROM ys.state
  AND v.action_taken = codes.action_taken
GROUP BY ys.year, ys.state, codes.action_taken, codes.action_label, ys.n
""")


def process_rates(spark: SparkSession, tables_dir: str, filters: Filters | None = None) -> DataFrame:
    return metrics.process_rates(tables.lending_records(spark, tables_dir), filters)


PROCESS_RATES_SQL = with_valid("""
SELECT year, state, purpose,
  count(*) FILTER (WHERE action_taken <> 6) AS volume,
  count(*) FILTER (WHERE action_taken = 4) AS withdrawn,
  count(*) FILTER (WHERE action_taken = 5) AS incomplete,
  (count(*) FILTER (WHERE action_taken = 4))::DOUBLE
    / nullif(count(*) FILTER (WHERE action_taken <> 6), 0) AS withdrawal_rate,
  (count(*) FILTER (WHERE action_taken = 5))::DOUBLE
    / nullif(count(*) FILTER (WHERE action_taken <> 6), 0) AS incomplete_rate
FROM valid GROUP BY year, state, purpose
""")


def distinct_entities(spark: SparkSession, tables_dir: str, filters: Filters | None = None) -> DataFrame:
    return metrics.distinct_entities(tables.lending_records(spark, tables_dir), filters)


DISTINCT_ENTITIES_SQL = with_valid("""
SELECT year, state, count(DISTINCT lei) AS lenders, count(DISTINCT county) AS counties
FROM valid GROUP BY year, state
""")


def executive_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.executive_cube(tables.lending_records(spark, tables_dir))


def county_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.county_volume(tables.lending_records(spark, tables_dir))


COUNTY_VOLUME_SQL = with_valid("""
SELECT year, state, county, purpose, count(*) FILTER (WHERE action_taken <> 6) AS volume
FROM valid GROUP BY year, state, county, purpose
""")


def geography_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.geography_metrics(tables.lending_records(spark, tables_dir))


GEOGRAPHY_METRICS_SQL = with_valid("""
SELECT year, state, county, lei, count(*) AS records,
  count(*) FILTER (WHERE action_taken <> 6) AS volume,
  count(*) FILTER (WHERE action_taken IN (1, 2, 3)) AS decisions,
  count(*) FILTER (WHERE action_taken = 1) AS originations,
  count(*) FILTER (WHERE action_taken = 3) AS denials
FROM valid GROUP BY year, state, county, lei
""")


def state_scorecard(spark: SparkSession, tables_dir: str, filters: Filters | None = None) -> DataFrame:
    return metrics.state_scorecard(tables.lending_records(spark, tables_dir), filters)


def yearly_trend(spark: SparkSession, tables_dir: str, filters: Filters | None = None) -> DataFrame:
    return metrics.yearly_trend(tables.lending_records(spark, tables_dir), filters)


def year_over_year(
    spark: SparkSession, tables_dir: str, filters: Filters | None = None, by: str = "state"
) -> DataFrame:
    return metrics.year_over_year(tables.lending_records(spark, tables_dir), filters, by)


YEAR_OVER_YEAR_SQL = with_valid("""
, per_year AS (
  SELECT state, year, count(*) FILTER (WHERE action_taken <> 6) AS volume,
    (count(*) FILTER (WHERE action_taken = 1))::DOUBLE
      / nullif(count(*) FILTER (WHERE action_taken IN (1, 2, 3)), 0) AS orate,
    (count(*) FILTER (WHERE action_taken = 3))::DOUBLE
      / nullif(count(*) FILTER (WHERE action_taken IN (1, 2, 3)), 0) AS drate
  FROM valid GROUP BY state, year)
, cur AS (SELECT state, max(year) AS current_year FROM per_year GROUP BY state)
SELECT cur.state, cur.current_year::BIGINT AS current_year, (cur.current_year - 1)::BIGINT AS prior_year,
  c.volume, p.volume AS prior_volume,
  (c.volume - p.volume)::DOUBLE / nullif(p.volume, 0) AS volume_change,
  100.0 * (c.orate - p.orate) AS origination_rate_change_pts,
  100.0 * (c.drate - p.drate) AS denial_rate_change_pts,
  cur.current_year::VARCHAR || ' vs ' || (cur.current_year - 1)::VARCHAR AS label
FROM cur JOIN per_year c ON c.state IS NOT DISTINCT FROM cur.state AND c.year = cur.current_year
LEFT JOIN per_year p ON p.state IS NOT DISTINCT FROM cur.state AND p.year = cur.current_year - 1
""")


def record_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.record_labels(tables.lending_records(spark, tables_dir))


def unexpected_race_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed applicant race labels outside the nine allowed ones."""
    labelled = metrics.record_labels(tables.lending_records(spark, tables_dir))
    return (
        labelled.select("race_label").distinct()
        .filter(~F.col("race_label").isin(*ALLOWED_RACE_LABELS))
    )


def segment_mix(
    spark: SparkSession, tables_dir: str, mix: str = "purpose_by_state", filters: Filters | None = None
) -> DataFrame:
    return metrics.segment_mix(tables.lending_records(spark, tables_dir), mix, filters)


def income_band_outcomes(spark: SparkSession, tables_dir: str, filters: Filters | None = None) -> DataFrame:
    return metrics.income_band_outcomes(tables.lending_records(spark, tables_dir), filters)


def demographic_outcome_rates(spark: SparkSession, tables_dir: str, filters: Filters | None = None) -> DataFrame:
    return metrics.demographic_outcome_rates(tables.lending_records(spark, tables_dir), filters)


def denial_rate_breakdown(spark: SparkSession, tables_dir: str, filters: Filters | None = None) -> DataFrame:
    return metrics.denial_rate_breakdown(tables.lending_records(spark, tables_dir), filters)


def approx_income_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_income_quantiles(tables.lending_records(spark, tables_dir))


def approx_distinct_lenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_distinct_lenders(tables.lending_records(spark, tables_dir))


# --- older summaries ---------------------------------------------------------

def lending_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.lending_overview(tables.lending_records(spark, tables_dir))


LENDING_OVERVIEW_SQL = with_valid("""
SELECT year, count(*) AS records, sum(loan_amount) AS total_loan_amount,
  avg(loan_amount) AS avg_loan_amount, median(loan_amount) AS median_loan_amount,
  sum(income) AS total_income, avg(income) AS avg_income, median(income) AS median_income
FROM valid GROUP BY year
""")


def borrower_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.borrower_analysis(tables.lending_records(spark, tables_dir))


def lender_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.lender_performance(tables.lending_records(spark, tables_dir))


LENDER_PERFORMANCE_SQL = with_valid("""
SELECT lei, count(*) AS records, sum(loan_amount) AS total_loan_amount,
  avg(loan_amount) AS avg_loan_amount, sum(income) AS total_income, avg(income) AS avg_income
FROM valid GROUP BY lei
""")


def legacy_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.legacy_kpis(tables.lending_records(spark, tables_dir))


LEGACY_KPIS_SQL = with_valid("""
SELECT count(*) AS total_records,
  count(*) FILTER (WHERE action_taken = 1) AS originations,
  count(*) FILTER (WHERE action_taken = 1) AS approvals,
  count(*) FILTER (WHERE action_taken = 3) AS denials,
  100.0 * (count(*) FILTER (WHERE action_taken = 1)) / nullif(count(*), 0) AS approval_rate,
  100.0 * (count(*) FILTER (WHERE action_taken = 3)) / nullif(count(*), 0) AS denial_rate,
  avg(loan_amount) AS avg_loan_amount, median(income) AS median_income
FROM valid
""")


def share_of_total(spark: SparkSession, tables_dir: str, by: str = "action") -> DataFrame:
    return metrics.share_of_total(tables.lending_records(spark, tables_dir), by)


SHARE_OF_TOTAL_SQL = with_valid("""
SELECT 'action' AS dimension, action_taken::VARCHAR AS value, count(*) AS records,
  100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM valid GROUP BY action_taken
""")


def denial_reason_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.denial_reason_slots(tables.lending_records(spark, tables_dir))


def top_by_records(spark: SparkSession, tables_dir: str, key: str = "county", k: int = 20) -> DataFrame:
    return metrics.top_by_records(tables.lending_records(spark, tables_dir), key, k)


TOP_BY_RECORDS_SQL = with_valid("""
SELECT row_number() OVER (ORDER BY count(*) DESC, county) AS position, county AS key_value,
  count(*) AS records
FROM valid GROUP BY county ORDER BY records DESC, key_value LIMIT 20
""")


# --- lender rankings over records ---------------------------------------------

def lender_rank(spark: SparkSession, tables_dir: str, filters: Filters | None = None) -> DataFrame:
    return lenders.lender_rank(tables.lending_records(spark, tables_dir), filters)


LENDER_RANK_SQL = with_valid("""
SELECT lei, volume, rank::INTEGER AS rank, rank <= 10 AS top10, rank <= 15 AS top15 FROM (
  SELECT lei, count(*) FILTER (WHERE action_taken <> 6) AS volume,
    row_number() OVER (ORDER BY count(*) FILTER (WHERE action_taken <> 6) DESC, lei) AS rank
  FROM valid GROUP BY lei HAVING count(*) FILTER (WHERE action_taken <> 6) > 0)
""")


def top_lender_segments(
    spark: SparkSession, tables_dir: str, segment: str = "state", filters: Filters | None = None
) -> DataFrame:
    return lenders.top_lender_segments(tables.lending_records(spark, tables_dir), segment, filters)


def segment_reconciliation(spark: SparkSession, tables_dir: str, segment: str = "state") -> DataFrame:
    return lenders.segment_reconciliation(tables.lending_records(spark, tables_dir), segment)


# --- more reference queries ----------------------------------------------------

STATE_SCORECARD_SQL = with_valid("""
SELECT state,
  CASE WHEN state IS NULL OR trim(state) = '' THEN 'Unknown'
       WHEN state = 'CA' THEN 'California' WHEN state = 'FL' THEN 'Florida'
       WHEN state = 'IL' THEN 'Illinois' WHEN state = 'NY' THEN 'New York'
       WHEN state = 'TX' THEN 'Texas' ELSE state END AS state_label,
  count(*) FILTER (WHERE action_taken <> 6) AS volume,
  (count(*) FILTER (WHERE action_taken = 1))::DOUBLE
    / nullif(count(*) FILTER (WHERE action_taken IN (1, 2, 3)), 0) AS origination_rate,
  (count(*) FILTER (WHERE action_taken = 3))::DOUBLE
    / nullif(count(*) FILTER (WHERE action_taken IN (1, 2, 3)), 0) AS denial_rate,
  avg(loan_amount) FILTER (WHERE action_taken = 1) AS avg_originated_amount,
  median(income) AS median_income
FROM valid GROUP BY state
""")

INCOME_BAND_OUTCOMES_SQL = with_valid("""
, banded AS (
  SELECT *, CASE WHEN income IS NULL THEN 99 WHEN income >= 250 THEN 5 WHEN income >= 150 THEN 4
                 WHEN income >= 100 THEN 3 WHEN income >= 50 THEN 2 ELSE 1 END AS income_band_key
  FROM valid)
SELECT income_band_key::INTEGER AS income_band_key,
  CASE income_band_key WHEN 99 THEN 'Income not reported' WHEN 5 THEN '$250K+' WHEN 4 THEN '$150K-$249K'
       WHEN 3 THEN '$100K-$149K' WHEN 2 THEN '$50K-$99K' ELSE 'Under $50K' END AS income_band,
  count(*) FILTER (WHERE action_taken <> 6) AS volume,
  count(*) FILTER (WHERE action_taken IN (1, 2, 3)) AS decisions,
  (count(*) FILTER (WHERE action_taken = 1))::DOUBLE
    / nullif(count(*) FILTER (WHERE action_taken IN (1, 2, 3)), 0) AS origination_rate,
  (count(*) FILTER (WHERE action_taken = 3))::DOUBLE
    / nullif(count(*) FILTER (WHERE action_taken IN (1, 2, 3)), 0) AS denial_rate,
  avg(loan_amount) FILTER (WHERE action_taken = 1) AS avg_originated_amount
FROM banded GROUP BY income_band_key
""")

YEARLY_TREND_SQL = with_valid("""
SELECT 'state' AS breakdown, year, state AS value, count(*) FILTER (WHERE action_taken <> 6) AS volume,
  NULL::DOUBLE AS origination_rate, NULL::DOUBLE AS denial_rate
FROM valid GROUP BY year, state
UNION ALL
SELECT 'purpose', year, purpose, count(*) FILTER (WHERE action_taken <> 6), NULL, NULL
FROM valid GROUP BY year, purpose
UNION ALL
SELECT 'total', year, 'ALL', count(*) FILTER (WHERE action_taken <> 6),
  (count(*) FILTER (WHERE action_taken = 1))::DOUBLE / nullif(count(*) FILTER (WHERE action_taken IN (1, 2, 3)), 0),
  (count(*) FILTER (WHERE action_taken = 3))::DOUBLE / nullif(count(*) FILTER (WHERE action_taken IN (1, 2, 3)), 0)
FROM valid GROUP BY year
""")

DENIAL_REASON_SLOTS_SQL = with_valid("""
SELECT slot, filled FROM (
  SELECT 'denial_reason_1' AS slot, count(*) FILTER (WHERE trim(denial_reason_1) <> '') AS filled FROM valid
  UNION ALL SELECT 'denial_reason_2', count(*) FILTER (WHERE trim(denial_reason_2) <> '') FROM valid
  UNION ALL SELECT 'denial_reason_3', count(*) FILTER (WHERE trim(denial_reason_3) <> '') FROM valid
  UNION ALL SELECT 'denial_reason_4', count(*) FILTER (WHERE trim(denial_reason_4) <> '') FROM valid)
""")

INGEST_RECONCILIATION_SQL = """
WITH raw AS (
  SELECT source_file,
    CASE WHEN activity_year IN (%(tokens)s) THEN NULL ELSE activity_year END AS y,
    CASE WHEN lei IN (%(tokens)s) THEN NULL ELSE lei END AS l,
    CASE WHEN action_taken IN (%(tokens)s) THEN NULL ELSE action_taken END AS a,
    CASE WHEN loan_amount IN (%(tokens)s) THEN NULL ELSE loan_amount END AS m,
    CASE WHEN state_code IN (%(tokens)s) THEN NULL ELSE state_code END AS st
  FROM loan_applications
  WHERE regexp_full_match(source_file, 'hmda_[0-9]{4}_[A-Za-z]{2}\\.csv')
     OR regexp_full_match(lower(source_file), 'hmda_[0-9]{4}_multi_state\\.csv')
), t AS (
  SELECT source_file,
    regexp_extract(source_file, '_([0-9]{4})_', 1) AS year_bucket,
    CASE WHEN regexp_full_match(lower(source_file), 'hmda_[0-9]{4}_multi_state\\.csv') THEN upper(%(strip_st)s)
         ELSE upper(regexp_extract(source_file, '_([A-Za-z]{2})\\.csv', 1)) END AS state_bucket,
    %(year)s IS NULL AS r1,
    (CASE WHEN %(strip_l)s IN ('', 'NA', 'N/A', 'nan', '<NA>') THEN NULL ELSE %(strip_l)s END) IS NULL AS r2,
    coalesce(NOT (%(action)s BETWEEN 1 AND 8), true) AS r3,
    coalesce(%(amount)s <= 0, false) AS r4
  FROM raw
), f AS (SELECT *, NOT (r1 OR r2 OR r3 OR r4) AS ok FROM t)
SELECT 'overall' AS level, 'all' AS bucket, count(*) AS total_rows, count(*) FILTER (WHERE ok) AS valid_rows,
  count(*) FILTER (WHERE NOT ok) AS rejected_rows FROM f
UNION ALL SELECT 'file', source_file, count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM f GROUP BY source_file
UNION ALL SELECT 'year', year_bucket, count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM f GROUP BY year_bucket
UNION ALL SELECT 'state', state_bucket, count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM f GROUP BY state_bucket
UNION ALL SELECT 'rule', 'missing_activity_year', count(*) FILTER (WHERE r1), 0, count(*) FILTER (WHERE r1) FROM f
UNION ALL SELECT 'rule', 'missing_lei', count(*) FILTER (WHERE r2), 0, count(*) FILTER (WHERE r2) FROM f
UNION ALL SELECT 'rule', 'invalid_action_taken', count(*) FILTER (WHERE r3), 0, count(*) FILTER (WHERE r3) FROM f
UNION ALL SELECT 'rule', 'invalid_loan_amount', count(*) FILTER (WHERE r4), 0, count(*) FILTER (WHERE r4) FROM f
"""
INGEST_RECONCILIATION_SQL = INGEST_RECONCILIATION_SQL % {
    "tokens": ", ".join("'" + t.replace("'", "''") + "'" for t in schema.NULL_TOKENS),
    "strip_st": strip_sql("st"),
    "strip_l": strip_sql("l"),
    "year": f"({int_sql('y')})",
    "action": f"({int_sql('a')})",
    "amount": f"({double_sql('m')})",
}
