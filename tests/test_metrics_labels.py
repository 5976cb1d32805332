"""Labels, trends, mixes, medians and the cube on small frames built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from larkspur.functions.filters import Filters
from larkspur.operators import metrics

VIEW = "year bigint, state string, purpose string, county string, lei string, action_taken bigint, loan_amount double, income double"


def view(spark, rows):
    return spark.createDataFrame(rows, VIEW)


def test_kpis_rates_and_even_median(spark):
    rows = [
        (2024, "CA", "1", "06037", "L", 1, 100.0, 10.0),
        (2024, "CA", "1", "06037", "L", 3, 200.0, 20.0),
        (2024, "CA", "1", "06037", "L", 6, 300.0, 30.0),
        (2024, "CA", "1", "06037", "L", 4, None, 40.0),
        (2024, "TX", "1", "48201", "L", 6, 100.0, None),  # purchased only: no decisions
    ]
    got = {r.state: r for r in metrics.executive_kpis(view(spark, rows)).collect()}
    ca, tx = got["CA"], got["TX"]
    assert (ca.records, ca.volume, ca.decisions, ca.originations, ca.denials) == (4, 3, 2, 1, 1)
    assert ca.origination_rate == 0.5 and ca.denial_rate == 0.5
    assert ca.avg_originated_amount == 100.0
    assert ca.median_income == 25.0  # mean of the two middle values, purchased loan included
    assert tx.origination_rate is None and tx.median_income is None and tx.volume == 0


def test_outcome_counts_include_zero_codes(spark):
    rows = [(2024, "CA", "1", "c", "L", 1, None, None), (2024, "CA", "1", "c", "L", 1, None, None)]
    got = {r.action_taken: (r.records, r.share_of_records) for r in metrics.outcome_counts(view(spark, rows)).collect()}
    assert len(got) == 8 and got[1] == (2, 1.0) and got[5] == (0, 0.0)


def test_year_over_year_gap_and_year_filter(spark):
    rows = [(y, s, "1", "c", "L", a, None, None)
            for y, s, n in ((2023, "CA", 4), (2025, "CA", 5), (2024, "TX", 2), (2025, "TX", 3))
            for a in [1] * n]
    got = {r.state: r for r in metrics.year_over_year(view(spark, rows)).collect()}
    assert got["CA"].current_year == 2025 and got["CA"].prior_volume is None and got["CA"].volume_change is None
    assert got["TX"].prior_volume == 2 and got["TX"].volume_change == 0.5
    assert got["TX"].label == "2025 vs 2024"
    filtered = {r.state: r for r in metrics.year_over_year(view(spark, rows), Filters(year=2025)).collect()}
    assert filtered["TX"].prior_volume == 2  # the prior year escapes the year filter


def test_segment_mix_shares_sum_to_one(spark):
    rows = [(2024, s, p, "c", "L", a, None, inc) for s, p, a, inc in (
        ("CA", "1", 1, 10.0), ("CA", "31", 1, 60.0), ("CA", "31", 3, 120.0), ("TX", "1", 6, None))]
    v = view(spark, rows).withColumns({
        "loan_purpose": F.col("purpose"), "applicant_sex": F.lit("1"),
        **{f"applicant_race_{i}": F.lit(None).cast("string") for i in range(1, 6)},
    })
    got = {(r.group_value, r.segment): r.share for r in metrics.segment_mix(v, "purpose_by_state").collect()}
    assert got[("CA", "Home purchase")] == pytest.approx(1 / 3) and got[("CA", "Refinancing")] == pytest.approx(2 / 3)
    assert got[("TX", "Home purchase")] is None


def test_cube_marks_rolled_up_levels(spark):
    rows = [(2024, "CA", "1", "c", "L", 1, 100.0, 10.0), (2025, "CA", "31", "c", "L", 6, 50.0, 30.0)]
    cube = {(r.year, r.state, r.purpose): r for r in metrics.executive_cube(view(spark, rows)).collect()}
    # (y,s,p) 2 + (y,s) 2 + (y,p) 2 + (s,p) 2 + (y) 2 + (s) 1 + (p) 2 + () 1
    assert len(cube) == 14
    top = cube[(0, "ALL", "ALL")]
    assert (top.records, top.volume, top.action_1, top.action_6, top.median_income) == (2, 1, 1, 1, 20.0)
    assert metrics.executive_cube(view(spark, [])).count() == 0


def test_filters_validate_scope():
    with pytest.raises(ValueError):
        Filters(year=2022)
    with pytest.raises(ValueError):
        Filters(county="06037")
    with pytest.raises(ValueError):
        Filters(state="CA", county="0603")
    assert Filters(state="CA", county="06037").county == "06037"


def test_cube_medians_match_exact_percentile(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for _ in range(600):
        income = rnd.choice([None, -5.0, 0.0, 12.5, 40.0, 40.0, 85.0, 120.0, 1e6]) if rnd.random() < 0.5 \
            else float(rnd.randint(1, 400))
        rows.append((rnd.choice([2023, 2024, 2025]), rnd.choice(["CA", "TX", None]), rnd.choice(["1", "31", None]),
                     "c", "L", rnd.randint(1, 8), float(rnd.randint(1, 900)), income))
    # One cell with only missing incomes and one with a single record.
    rows += [(2023, "NY", "4", "c", "L", 1, 10.0, None), (2023, "NY", "4", "c", "L", 3, 20.0, None),
             (2024, "NY", "5", "c", "L", 2, 30.0, 77.0)]
    v = view(spark, rows)
    got = {(r.year, r.state, r.purpose): (r.records, r.avg_income, r.median_income)
           for r in metrics.executive_cube(v).collect()}
    direct = v.cube("year", "state", "purpose").agg(
        F.grouping("year").alias("gy"), F.grouping("state").alias("gs"), F.grouping("purpose").alias("gp"),
        F.count(F.lit(1)).alias("records"), F.avg("income").alias("avg_income"),
        F.percentile("income", 0.5).alias("median_income"),
    ).collect()
    assert len(got) == len(direct)
    for r in direct:
        k = (0 if r.gy else r.year, "ALL" if r.gs else r.state, "ALL" if r.gp else r.purpose)
        records, avg, median = got[k]
        assert records == r.records
        assert (avg is None) == (r.avg_income is None) and (avg is None or avg == pytest.approx(r.avg_income))
        assert median == r.median_income
