"""Hand-worked cases for risk measures and for odd values in parsing, staging and profiling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larkspur import schema
from larkspur.functions.text import parse_double, parse_integer
from larkspur.operators import lenders, profile, risk, warehouse

YEAR = "year long, state string"


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_denial_reasons_count_a_code_once_per_record(spark):
    view = spark.createDataFrame(
        [(2024, None, 3, "1", " 1", "10", None), (2024, None, 3, None, " ", None, None), (2024, None, 1, "1", None, None, None)],
        f"{YEAR}, action_taken int, denial_reason_1 string, denial_reason_2 string, denial_reason_3 string, denial_reason_4 string",
    )
    assert rows(risk.denial_reasons(view)) == {(2024, None, "1", 1, 2, 0.5), (2024, None, "10", 1, 2, 0.5)}


def test_disparity_compares_with_like_applications(spark):
    schema_ = f"{YEAR}, purpose string, income_band string, action_taken int, race_label string, sex_label string, derived_ethnicity string, applicant_age string"
    view = spark.createDataFrame(
        [(2024, "CA", "1", "b", 3, "A", "F", " ", "25-34"), (2024, "CA", "1", "b", 1, "B", "F", None, "25-34"), (2024, "CA", None, "b", 3, "B", "F", "x", None)],
        schema_,
    )
    found = {(r["dimension"], r["label"]): (r["decisions"], r["denials"], r["expected_denials"], r["ratio"]) for r in risk.denial_disparity(view).collect()}
    assert found["race", "A"] == (1, 1, 0.5, 2.0)
    assert found["race", "B"] == (2, 1, 1.5, pytest.approx(2 / 3))
    assert found["ethnicity", "Unknown"] == (2, 1, 1.0, 1.0)
    assert found["age", "Unknown"][:2] == (1, 1)


def test_portfolio_risk_skips_ranges_and_ranks_areas(spark):
    data = [(2024, "CA", "80", "20%-<30%", "1e1", None, "1", str(i), 10.0) for i in range(6)]
    data.append((2024, "CA", "NaN", "40", None, None, "2", " ", 40.0))
    view = spark.createDataFrame(
        data, f"{YEAR}, loan_to_value_ratio string, debt_to_income_ratio string, interest_rate string, rate_spread string, hoepa_status string, derived_msa_md string, loan_amount double"
    )
    assert rows(risk.portfolio_risk(view)) == {(2024, "CA", 7, 80.0, 40.0, 10.0, None, 6 / 7, 0.5)}


def test_numbers_take_nothing_but_digits(spark):
    texts = ["12", " +12\t", "12\x00", "1d　", "99999999999999999999", "1e400", ".5", "0x10", "12\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [tuple(r) for r in df.select(parse_integer("t"), parse_double("t")).collect()]
    assert found == [(12, 12.0), (12, 12.0), (None, None), (None, None), (None, 1e20), (None, None), (None, 0.5), (None, None), (12, 12.0)]


def test_row_ids_stay_apart_in_files_of_any_length(spark):
    data = [("a.csv", 2**41), ("a.csv", 5), ("b.csv", 0), ("b.csv", 7)]
    lines = spark.createDataFrame(data, "source_file string, source_row long")
    lines = lines.withColumns({c: F.lit(None).cast("string") for c in schema.SOURCE_COLUMNS})
    staged = warehouse.stage_records(lines, dt.datetime(2026, 1, 1)).orderBy("source_file", "source_row")
    ids = [r["stg_row_id"] for r in staged.collect()]
    assert ids == sorted(set(ids)) and len(ids) == 4


def test_profile_lists_the_columns_of_an_empty_table(spark):
    assert rows(profile.profile_columns(spark.createDataFrame([], "a string, b int"))) == {("a", 0, 0.0, 0), ("b", 0, 0.0, 0)}


def test_empty_search_puts_named_lenders_first(spark):
    mart = spark.createDataFrame([("X", 9), ("Y", 1)], "lei string, volume long")
    names = spark.createDataFrame([("X", None), ("Y", "Bank")], "lei string, lender_name string")
    assert [r["lei"] for r in lenders.search_lenders(mart, names).orderBy("position").collect()] == ["Y", "X"]
