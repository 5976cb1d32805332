"""Profiling, the strict pipeline and the approximate jobs against
brute-force pandas versions and accuracy bounds."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from larkspur.functions.text import parse_whole
from larkspur.operators import legacy, profile
from larkspur.plans import lending, quality
from larkspur.plans import legacy as legacy_plan
from larkspur import schema


@pytest.fixture(scope="module")
def raw_pd(sf0001):
    df = pd.read_parquet(os.path.join(sf0001, "loan_applications.parquet"))
    tokens = set(schema.NULL_TOKENS)
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].where(~df[c].isin(tokens), None)
    return df


def test_profile_columns_brute_force(spark, sf0001, raw_pd):
    got = {r.column_name: (r.missing, r.distinct_values) for r in quality.profile_columns(spark, sf0001).collect()}
    want = {c: (int(raw_pd[c].isna().sum()), int(raw_pd[c].dropna().astype(str).nunique())) for c in raw_pd.columns}
    assert got == want


def test_key_uniqueness_brute_force(spark, sf0001, raw_pd):
    r = quality.key_uniqueness(spark, sf0001).first()
    cols = list(schema.SOURCE_COLUMNS)
    distinct = len(raw_pd[cols].astype(object).where(raw_pd[cols].notna(), "\0").drop_duplicates())
    assert (r.rows, r.distinct_keys, r.duplicate_rows, r.unique) == (len(raw_pd), distinct, len(raw_pd) - distinct,
                                                                     len(raw_pd) == distinct)


def test_top_values_brute_force(spark, sf0001, raw_pd):
    got = {(r.column_name, r.rank): (r.value, r.records) for r in quality.top_values(spark, sf0001).collect()}
    for c in ("action_taken", "state_code", "derived_race"):
        counts = raw_pd[c].fillna("\0").value_counts()
        items = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] != "\0", kv[0]))[:5]
        for i, (v, n) in enumerate(items, 1):
            assert got[(c, i)] == (None if v == "\0" else v, n)


def test_infer_types_brute_force(spark, sf0001):
    df = pd.read_parquet(os.path.join(sf0001, "loan_applications.parquet"))
    got = {r.column_name: r.inferred for r in quality.infer_column_types(spark, sf0001).collect()}
    num = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    for c in schema.SOURCE_COLUMNS:
        vals = [v.strip() for v in df[c].dropna()]
        vals = [v for v in vals if v and v != "NA"]
        if vals and all(re.fullmatch(r"[+-]?[0-9]+", v) for v in vals):
            want = "integer"
        elif vals and all(num.match(v) and abs(float(v)) != float("inf") for v in vals):
            want = "numeric"
        else:
            want = "string"
        assert got[c] == want, c


def test_tag_strict_rules(spark):
    cols = ["source_file", "source_row", "activity_year", "lei", "census_tract", "loan_amount", "action_taken",
            "applicant_age", "state_code", "county_code", "loan_purpose", "lien_status", "rate_spread"]
    rows = [
        ("f", 1, "2024", "ABCDEFGHIJ0123456789", "06037000100", "1000", "1", "35", "ca", "06037", "1", "1", "1.5"),
        ("f", 2, "2021", "abc", "0603700010", "-5", "9", "200", "C1", "6037", "31", "1", "NA"),
        ("f", 3, None, "ABCDEFGHIJ0123456789", None, "1000", "1", "NA", None, None, "1", "4", "-20"),
    ]
    df = legacy.coerce_by_name(spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c == 'source_row' else 'string'}" for c in cols)))
    got = {r.source_row: r.failed for r in legacy.tag_strict(df).collect()}
    assert got[1] == ""
    assert got[2] == ("activity_year; lei; state_code; county_code; census_tract; loan_amount; applicant_age; "
                      "action_taken; loan_purpose")
    assert got[3] == "required_not_null; rate_spread; lien_status"


def test_strict_rules_fail_without_purpose_and_lien(spark):
    df = spark.createDataFrame([("2024", "ABCDEFGHIJ0123456789", "06037000100", 1000.0, 1)],
                               "activity_year string, lei string, census_tract string, loan_amount double, action_taken bigint")
    assert legacy.tag_strict(df).first().failed == "loan_purpose; lien_status"


def test_lookups_refuse_conflicts_and_decode_as_text(spark):
    lookups = spark.createDataFrame([
        ("loan_type", "1", "Conventional"), ("loan_type", " 4", "USDA"), ("loan_type", "4", "Rural"),
        ("race", "22", "Chinese"), ("race", "22 ", " Chinese"), ("sex", "1", "Male"),
    ], "lookup_name string, code string, description string")
    table = {(r.lookup_name, r.code): r.description for r in legacy.read_lookup_tables(lookups).collect()}
    assert table == {("loan_type", "1"): "Conventional", ("race", "22"): "Chinese", ("sex", "1"): "Male"}
    recs = spark.createDataFrame([(1, 4, "22", 1), (2, 1, None, 9)],
                                 "source_row bigint, loan_type bigint, applicant_race_1 string, applicant_sex bigint")
    out = {r.source_row: r for r in legacy.decode_codes(recs, lookups).collect()}
    assert out[1].loan_type_description is None and out[1].applicant_race_1_description == "Chinese"
    assert out[2].loan_type_description == "Conventional" and out[2].applicant_sex_description is None
    assert "action_taken_description" not in legacy.decode_codes(recs, lookups).columns


def test_decoding_joins_nothing_to_the_records(spark):
    lookups = spark.createDataFrame([("sex", "1", "Male")], "lookup_name string, code string, description string")
    out = legacy.decode_codes(spark.createDataFrame([(1,), (None,)], "applicant_sex bigint"), lookups)
    assert {r.applicant_sex_description for r in out.collect()} == {"Male", None}
    assert "Join" not in out._jdf.queryExecution().executedPlan().toString()


def test_strict_ingest_counts_balance(spark, sf0001):
    r = legacy_plan.strict_ingest(spark, sf0001).first()
    assert r.total_rows == r.valid_rows + r.invalid_rows == 2000
    assert r.rejection_rate == pytest.approx(100 * r.invalid_rows / r.total_rows)


def test_approx_quantiles_within_rank_error(spark, sf001):
    import numpy as np

    view = lending.valid_records(spark, sf001)
    exact = {}
    for r in view.selectExpr(
        "activity_year as year", "upper(trim(state_code)) as state", "trim(loan_purpose) as purpose", "income"
    ).where("income is not null").collect():
        exact.setdefault((r.year, r.state, r.purpose), []).append(r.income)
    for r in lending.approx_income_quantiles(spark, sf001).collect():
        vals = np.sort(np.array(exact[(r.year, r.state, r.purpose)]))
        n = len(vals)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in vals
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_distinct_lenders_accuracy(spark, sf001):
    got = lending.approx_distinct_lenders(spark, sf001)
    from larkspur.plans import tables

    exact = tables.lending_records(spark, sf001).groupBy("year", "state", "county").agg(
        F.count_distinct("lei").alias("exact"))
    rows = got.join(exact, ["year", "state", "county"]).collect()
    ok = [abs(r.approx_lenders - r.exact) <= 0.05 * r.exact for r in rows]
    assert sum(ok) >= 0.95 * len(rows)
    assert all(r.approx_lenders == r.exact for r in rows if r.exact < 20)


def test_values_are_counted_before_the_shuffle(spark):
    df = spark.range(0, 4000, 1, 2).select(F.lit("7").alias("code"), F.when(F.col("id") > 0, F.lit("NA")).alias("note"))
    assert profile._batch_counts(df, df.columns).count() <= 6
    counts = {(r.column_name, r.value): r.records for r in profile.value_counts(df, df.columns).collect()}
    assert counts == {("code", "7"): 4000, ("note", "NA"): 3999, ("note", None): 1}
    missing = {r.column_name: r.missing for r in profile.profile_columns(df, ["NA"]).collect()}
    assert missing == {"code": 0, "note": 4000}


def test_whole_numbers_of_plain_and_unusual_text(spark):
    wanted = {
        "12": 12, "\u00a0+7\t": 7, "1.0": 1, " 2e3": 2000, "1.5": None, "": None, "NA": None, "1d": None,
        "0" * 120 + "5": 5, "1e400": None, "9" * 309: None,
    }
    df = spark.createDataFrame([(v,) for v in wanted], "v string")
    assert {r.v: r.n for r in df.select("v", parse_whole("v").alias("n")).collect()} == wanted
