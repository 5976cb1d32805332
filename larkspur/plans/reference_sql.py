"""Building blocks of the DuckDB reference queries.

The reference queries restate, in plain SQL over the raw
`loan_applications` table, what each Spark job returns; tests compare
the two. This module holds the shared record-level derivation.
"""

from __future__ import annotations

from larkspur import schema

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in schema.NULL_TOKENS)
_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def strip_sql(x: str) -> str:
    return _STRIP.format(x=x)


def nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def int_sql(x: str) -> str:
    t = strip_sql(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def double_sql(x: str) -> str:
    t = strip_sql(x)
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite({d}) THEN {d} END"
    )


TEXT_COLUMNS = (
    "state_code", "county_code", "census_tract", "loan_purpose", "applicant_sex",
    "applicant_race_1", "applicant_race_2", "applicant_race_3", "applicant_race_4",
    "applicant_race_5", "occupancy_type",
    "denial_reason_1", "denial_reason_2", "denial_reason_3", "denial_reason_4",
)

# Valid records of conventionally named files, with the metric vocabulary.
VALID_RECORDS_CTE = f"""
raw AS (
  SELECT source_file, source_row,
    {nulled('activity_year')} AS activity_year, {nulled('lei')} AS lei,
    {nulled('action_taken')} AS action_taken, {nulled('loan_amount')} AS loan_amount,
    {nulled('income')} AS income,
    {", ".join(f"{nulled(c)} AS {c}" for c in TEXT_COLUMNS)}
  FROM loan_applications
  WHERE regexp_full_match(source_file, 'hmda_[0-9]{{4}}_[A-Za-z]{{2}}\\.csv')
     OR regexp_full_match(lower(source_file), 'hmda_[0-9]{{4}}_multi_state\\.csv')
),
typed AS (
  SELECT source_file, source_row,
    {int_sql('activity_year')} AS activity_year,
    CASE WHEN {strip_sql('lei')} IN ('', 'NA', 'N/A', 'nan', '<NA>') THEN NULL
         ELSE {strip_sql('lei')} END AS lei,
    {int_sql('action_taken')} AS action_taken,
    {double_sql('loan_amount')} AS loan_amount,
    {double_sql('income')} AS income,
    {", ".join(TEXT_COLUMNS)}
  FROM raw
),
valid AS (
  SELECT *,
    activity_year AS year,
    upper({strip_sql('state_code')}) AS state,
    {strip_sql('loan_purpose')} AS purpose,
    CASE WHEN county_code IS NOT NULL AND {strip_sql('county_code')} <> '' THEN county_code
         WHEN census_tract IS NOT NULL THEN substr(census_tract, 1, 5)
         ELSE 'UNKNOWN' END AS county,
    coalesce(census_tract, 'UNKNOWN') AS tract
  FROM typed
  WHERE activity_year IS NOT NULL AND lei IS NOT NULL
    AND action_taken BETWEEN 1 AND 8
    AND NOT coalesce(loan_amount <= 0, false)
)
"""


def with_valid(select_sql: str) -> str:
    """A full reference query: the valid-record CTEs, then `select_sql`."""
    return f"WITH {VALID_RECORDS_CTE}\n{select_sql}"
