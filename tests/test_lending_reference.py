"""Lending jobs against their DuckDB reference queries at sf0.01."""

from __future__ import annotations

import pytest

from larkspur.plans import lending
from tests.helpers import assert_same_rows

PAIRS = [
    ("executive_kpis", lending.EXECUTIVE_KPIS_SQL),
    ("outcome_counts", lending.OUTCOME_COUNTS_SQL),
    ("process_rates", lending.PROCESS_RATES_SQL),
    ("distinct_entities", lending.DISTINCT_ENTITIES_SQL),
    ("county_volume", lending.COUNTY_VOLUME_SQL),
    ("geography_metrics", lending.GEOGRAPHY_METRICS_SQL),
    ("year_over_year", lending.YEAR_OVER_YEAR_SQL),
    ("lending_overview", lending.LENDING_OVERVIEW_SQL),
    ("lender_performance", lending.LENDER_PERFORMANCE_SQL),
    ("legacy_kpis", lending.LEGACY_KPIS_SQL),
    ("share_of_total", lending.SHARE_OF_TOTAL_SQL),
    ("top_by_records", lending.TOP_BY_RECORDS_SQL),
    ("lender_rank", lending.LENDER_RANK_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, sf001, duck, name, sql):
    df = getattr(lending, name)(spark, sf001)
    expected = duck.execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected)
