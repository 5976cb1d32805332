"""Physical plan properties: pruning, partial aggregation, no Python on the
record path, bounded windows and broadcast dimension joins."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from larkspur.functions.filters import Filters
from larkspur.operators import warehouse
from larkspur.plans import geography, lending, names, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    lending.executive_kpis, lending.executive_cube, lending.geography_metrics, lending.outcome_counts,
    lending.year_over_year, lending.segment_mix, lending.demographic_outcome_rates, lending.lender_rank,
    geography.state_comparison, names.top_lenders,
], ids=lambda j: j.__name__)
def test_no_python_on_record_path(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES)


def test_kpis_prune_columns_and_aggregate_before_shuffle(spark, sf0001):
    df = lending.executive_kpis(spark, sf0001, Filters(year=2025, state="CA"))
    plan = plan_of(df)
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(len(s.split(",")) <= 8 for s in scans)
    assert "partial_count" in plan and "partial_percentile" in plan


def test_windows_only_over_aggregates(spark, sf0001):
    for job in (lending.lender_rank, geography.state_comparison, geography.county_comparison):
        plan = plan_of(job(spark, sf0001))
        for part in plan.split("Window [")[1:]:
            assert "Aggregate" in part, job.__name__


def test_fact_joins_broadcast_bounded_dimensions(spark, sf0001):
    staged = warehouse.stage_records(tables.valid_lines(spark, sf0001), dt.datetime(2026, 1, 1))
    dims = {n: warehouse.BUILDERS[n](staged) for n in warehouse.DIMENSION_NAMES}
    plan = plan_of(warehouse.build_fact(staged, dims))
    assert plan.count("BroadcastHashJoin") >= 4
